"""Toxicity scores from compression distance.

Two zstandard dictionaries are built from labelled texts: one of words typical
of ordinary text, and one that adds the words typical of toxic text.  A window
that the second dictionary shortens holds toxic language.  Such windows are then
compressed word by word, and a text's score comes from its largest gains, by a
logistic curve calibrated on labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from tallyline.llm.columns import let
from tallyline.llm.texts import with_text_results
from tallyline.sources.workspace import checkpoint_root

WINDOW, OVERLAP = 64, 24
#: Sizes of the dictionaries at most; together they fit the compressor's window.
ORDINARY_BYTES, TOXIC_BYTES = 8000, 32_000
#: Evidence (log-likelihood ratio) from which a word counts as typical of toxic text.
EVIDENCE = 20
GAINS = 3
LETTERS = re.compile(rb"[a-z\x80-\xff]+")


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Compresses with ``content`` as dictionary and without headers, which carry no information."""
    settings = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_checksum=False, write_dict_id=False,
        strategy=zstandard.STRATEGY_LAZY2, min_match=5, window_log=16, hash_log=16, chain_log=16, search_log=6, target_length=16,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def _surroundings(texts: DataFrame) -> DataFrame:
    """For each ``word``, in how many different surroundings it stands in toxic and in ordinary texts; copied texts add none."""

    def placed(found: Column) -> Column:
        return F.transform(found, lambda w, i: F.struct(w.alias("word"), F.xxhash64(F.get(found, i - 1), F.get(found, i + 1)).alias("around")))

    words = let(F.regexp_extract_all(F.lower("text"), F.lit(r"[a-z\x{80}-\x{10FFFF}]+"), F.lit(0)), placed)
    places = texts.select("toxic", F.inline(words)).distinct()
    return places.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("here"), F.count_if(F.col("toxic") == 0).alias("there"))


def _words_from(data: bytes, start: int, size: int, text_start: int) -> list[bytes]:
    """Words that begin in a window; those in its overlap or cut at its start belong to its neighbours."""
    cut = start > text_start and LETTERS.match(data, start - 1, start) is not None
    return [m.group() for m in LETTERS.finditer(data, start, start + size) if m.start() < start + WINDOW and not (cut and m.start() == start)]


def _joined(ranked: list[bytes], limit: int) -> bytes:
    """Words with spaces between, the highest ranked last, where references to them are shortest."""
    content = b""
    for word in ranked:
        if len(content) + len(word) + 1 > limit:
            break
        content = b" " + word + content
    return content


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionary contents and the logistic curve over a text's largest gains."""

    ordinary: bytes
    toxic: bytes
    curve: tuple[float, ...]


class _Scorer:
    def __init__(self, model: ToxicityModel) -> None:
        self.curve = np.array(model.curve)
        self.plain, self.marked = _compressor(model.ordinary), _compressor(model.toxic + model.ordinary)
        self.filler = b" " + model.ordinary[-WINDOW:].partition(b" ")[2]
        self.known: dict[bytes, float] = {}

    def saved(self, data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Bytes that the toxic dictionary saves on each window of ``data``."""
        segments = np.stack([starts, sizes], axis=1).astype("<u8").tobytes()
        windows = zstandard.BufferWithSegments(data, segments)
        plain, marked = (c.multi_compress_to_buffer(windows, threads=1) for c in (self.plain, self.marked))
        return np.array([len(a) - len(b) for a, b in zip(plain, marked, strict=True)], np.int64)

    def word_gains(self, words: list[bytes]) -> list[float]:
        """The bytes saved on each word times their share of the word.

        Words are compressed before a filler of ordinary words, as nothing is
        saved on the last bytes of a window.
        """
        new = list({w for w in words if w not in self.known})
        if new:
            sizes = np.array([len(w) + len(self.filler) for w in new])
            gains = self.saved(b"".join(w + self.filler for w in new), np.cumsum(sizes) - sizes, sizes)
            self.known.update((w, max(g, 0) ** 2 / len(w)) for w, g in zip(new, gains.tolist(), strict=True))
        gains = [self.known[w] for w in words]
        if len(self.known) > 500_000:
            self.known.clear()
        return gains

    def gains(self, texts: pa.Array) -> np.ndarray:
        """The largest gains of single words in each text, in falling order, 0 where there are none."""
        lowered = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
        lengths = pc.binary_length(lowered).to_numpy(zero_copy_only=False)
        best = np.zeros((len(texts), GAINS))
        if not lengths.any():
            return best
        # Nothing is saved on the last bytes of a window, so the last one goes on with ordinary words.
        lowered = pc.binary_join_element_wise(lowered, pa.scalar(self.filler.decode(), pa.large_string()), pa.scalar("", pa.large_string()))
        offsets = np.frombuffer(lowered.buffers()[1], np.int64)[lowered.offset :][: len(texts) + 1]
        data = lowered.buffers()[2].to_pybytes()
        windows = -(-lengths // WINDOW)
        owner = np.repeat(np.arange(len(texts)), windows)
        starts = offsets[:-1][owner] + WINDOW * (np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows))
        sizes = np.minimum(WINDOW + OVERLAP, offsets[1:][owner] - starts)
        telling = np.flatnonzero(self.saved(data, starts, sizes) > 0)
        if not len(telling):
            return best
        found = [_words_from(data, int(starts[i]), int(sizes[i]), int(offsets[owner[i]])) for i in telling]
        gains = np.array(self.word_gains([b" " + w for ws in found for w in ws]))
        place = np.repeat(owner[telling], [len(ws) for ws in found])
        order = np.lexsort((-gains, place))
        place, gains = place[order], gains[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        kept = (rank < GAINS) & (gains > 0)
        best[place[kept], rank[kept]] = gains[kept]
        return best

    def __call__(self, texts: pa.Array) -> dict[str, object]:
        return {"score": 1 / (1 + np.exp(-(self.curve[0] + self.gains(texts) @ self.curve[1:])))}


def _logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> tuple[float, ...]:
    """Weights (constant first) of a ridge-regularised logistic regression, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features]).astype(float)
    weights, penalty = np.zeros(x.shape[1]), ridge * np.diag([0.01, *[1.0] * features.shape[1]])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - penalty @ weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
    return tuple(weights.tolist())


def fit(texts: DataFrame) -> ToxicityModel:
    """Learn from texts with ``toxic`` 0 or 1: dictionaries from two thirds of them, the curve from the others.

    Spark counts the words; only those of the dictionaries, and the gains of the
    texts set aside, reach the driver program.
    """
    aside = F.pmod(F.xxhash64("text"), F.lit(3)) == 0
    seen = texts.where(~aside)
    size = F.octet_length("text")
    toxic_bytes, all_bytes = seen.agg(F.sum(F.when(F.col("toxic") == 1, size)), F.sum(size)).first()
    share = F.lit((toxic_bytes or 0) / max(1, all_bytes or 0))
    here, there, total = F.col("here"), F.col("there"), F.col("here") + F.col("there")
    ordinary = F.when(there > 0, there * F.ln(there / (total * (1 - share)))).otherwise(0)
    ratio = F.when(here > 4 * share * (total + 1) / (1 + 3 * share), 2 * (here * F.ln(here / (total * share)) + ordinary)).otherwise(0)
    words = _surroundings(seen).where(F.length("word") > 2).withColumn("evidence", ratio).persist()
    weight = there * F.octet_length("word")
    telling = words.where(F.col("evidence") > EVIDENCE).orderBy(F.desc("evidence"), "word").limit(TOXIC_BYTES // 3).collect()
    usual = words.where((F.col("evidence") < EVIDENCE) & (there > 0)).orderBy(weight.desc(), "word").limit(ORDINARY_BYTES // 3).collect()
    words.unpersist()
    model = ToxicityModel(_joined([r.word.encode() for r in usual], ORDINARY_BYTES), _joined([r.word.encode() for r in telling], TOXIC_BYTES), (0.0,) * (GAINS + 1))

    def make():
        scorer = _Scorer(model)
        return lambda found: {"gains": pa.array(list(scorer.gains(found)), pa.list_(pa.float64()))}

    rows = with_text_results(texts.where(aside).select("toxic", "text"), make, "gains array<double>").collect()
    gains = np.array([r.gains for r in rows]).reshape(-1, GAINS)
    return ToxicityModel(model.ordinary, model.toxic, _logistic(gains, np.array([r.toxic for r in rows])))


def learn(docs: DataFrame, labels: DataFrame, usable: Column | None = None, per_kind: int = 3000) -> ToxicityModel | None:
    """Learn from up to ``per_kind`` labelled documents of each kind, chosen by a hash of ``doc_id``.

    ``labels`` holds ``doc_id`` and ``toxic``; rows with nulls are passed over,
    and so are those where ``usable`` does not hold.  Returns None when either kind is missing.
    """
    checkpoint_root(docs.sparkSession)
    labelled = labels.where(F.lit(True) if usable is None else usable).groupBy("doc_id").agg(F.max("toxic").alias("toxic")).dropna()
    order = F.xxhash64("doc_id")
    chosen = [labelled.where(F.col("toxic") == kind).orderBy(order).limit(per_kind) for kind in (1, 0)]
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id").dropna(subset=["text"])
    texts = texts.select("toxic", "text").checkpoint()
    kinds = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    return fit(texts) if min(kinds.get(1, 0), kinds.get(0, 0)) > 2 else None


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """The columns of ``docs`` except the text, and ``score``: 0 to 1, higher for toxic texts.

    Whole texts are scored.  Null and empty texts get the score of a text
    without any toxic word.  Without a model every score is 0.
    """
    if model is None:
        return docs.drop("score", text).withColumn("score", F.lit(0.0))
    return with_text_results(docs, lambda: _Scorer(model), "score double", text)


def without_toxic(docs: DataFrame, model: ToxicityModel | None, limit: float = 0.5, text: str = "text") -> DataFrame:
    """``docs`` without the documents whose toxicity score reaches ``limit``; all of them without a model."""
    if model is None:
        return docs

    def make():
        scorer = _Scorer(model)
        return lambda texts: {"toxicity of text": scorer(texts)["score"]}

    scored = with_text_results(docs, make, "`toxicity of text` double", text, keep_text=True)
    return scored.where(F.col("toxicity of text") < limit).select(*[F.col(f"`{c}`") for c in docs.columns])
