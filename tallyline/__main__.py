"""``python -m tallyline``: run one job and write its output (see ``tallyline.cli``)."""

from tallyline.cli import main

main()
