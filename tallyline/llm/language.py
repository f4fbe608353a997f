"""Language identification with segmentation-marginalised unigram models.

Each language is a unigram model over the pieces of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, computed
by the forward algorithm for many words at once.  Piece probabilities are
learnt with expectation maximisation, whose expected counts are summed in Spark
tasks over the word counts of a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, functions as F

from tallyline.llm.texts import with_text_results, words

#: Letters of a word that are looked at together.
WIDTH = 24
#: Rows of letters that are looked at together: of short words, and of longer ones.
BLOCK, LONG_BLOCK = 1 << 13, 1 << 8
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Probability of a letter that no piece covers, in every language.
UNKNOWN = 1e-7
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Sorted piece hashes and the probability of each piece in each language; the last row is zero.

    ``longest`` is the number of letters of the longest piece.
    """

    languages: tuple[str, ...]
    pieces: np.ndarray
    probabilities: np.ndarray
    longest: int


def piece_hashes(model_file: str) -> tuple[np.ndarray, int]:
    """Sorted hashes of the vocabulary's pieces that lie within one word, and the length of the longest."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(vocabulary.get_piece_size())
    special = {i for i in ids if vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i) or vocabulary.is_unused(i)}
    usable = {vocabulary.id_to_piece(i) for i in ids if i not in special}
    usable = [p for p in usable if p and "▁" not in p[1:]]
    found = np.zeros(len(usable), np.uint64)
    for k, piece in enumerate(usable):
        for letter in piece:
            found[k] = (int(found[k]) * int(BASE) + ord(letter) + 1) % (1 << 64)
    return np.unique(found), max(map(len, usable))


def _letters(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of marked words, ``WIDTH`` to a row, with the rows' lengths and words."""
    strings = vocabulary.to_pylist()
    flat = np.frombuffer(("▁" + "▁".join(strings)).encode("utf-32-le", "surrogatepass"), np.uint32) if strings else np.zeros(0, np.uint32)
    sizes = np.fromiter((len(s) + 1 for s in strings), np.int64, len(strings))
    rows = -(-sizes // WIDTH)
    word = np.repeat(np.arange(len(strings)), rows)
    start = np.cumsum(sizes)[word] - sizes[word] + WIDTH * (np.arange(len(word)) - (np.cumsum(rows) - rows)[word])
    length = np.minimum(WIDTH, np.cumsum(sizes)[word] - start)
    order = np.argsort(-length, kind="stable")
    start, length, word = start[order], length[order], word[order]
    letters = flat[np.minimum(start[:, None] + np.arange(WIDTH), max(len(flat) - 1, 0))] if len(start) else np.zeros((0, WIDTH), np.uint32)
    return letters, length, word


def _lattice(letters: np.ndarray, length: np.ndarray, model: LanguageModel, known: int = 0) -> dict[tuple[int, int], np.ndarray]:
    """Place among the pieces of each span ``(start, end)`` of the rows that reach it; their number for none.

    Only spans that end behind the first ``known`` letters are looked up.
    """
    pieces, width = model.pieces, letters.shape[1]
    sums = np.zeros((len(letters), width + 1), np.uint64)
    for i in range(width):
        sums[:, i + 1] = sums[:, i] * BASE + letters[:, i].astype(np.uint64) + np.uint64(1)
    found, power = {}, [np.uint64(pow(int(BASE), k, 1 << 64)) for k in range(model.longest + 1)]
    for end in range(known + 1, width + 1):
        reach = int(np.searchsorted(-length, -end, side="right"))
        for start in range(max(0, end - model.longest), end if reach else 0):
            hashed = sums[:reach, end] - sums[:reach, start] * power[end - start]
            place = np.searchsorted(pieces, hashed)
            found[start, end] = np.where(pieces[np.minimum(place, len(pieces) - 1)] == hashed, place, len(pieces))
    return found


def _forward(lattice: dict, rows: int, probabilities: np.ndarray) -> np.ndarray:
    """Probability of each row's first letters, summed over segmentations: rows, letters, languages."""
    total = np.zeros((rows, WIDTH + 1, probabilities.shape[1]))
    total[:, 0] = 1
    for (start, end), place in lattice.items():
        n = len(place)
        total[:n, end] += total[:n, start] * (probabilities[place] + (UNKNOWN if end - start == 1 else 0))
    return total


def _transfers(letters: np.ndarray, model: LanguageModel) -> np.ndarray:
    """How the probabilities at each row's places follow from those at its first ``longest`` places.

    The forward algorithm is linear, so it runs from each of these places alone
    and for all rows at once: rows, places, languages, first places.
    """
    first = model.longest
    total = np.zeros((len(letters), letters.shape[1] + 1, len(model.languages), first))
    total[:, np.arange(first), :, np.arange(first)] = 1
    for (start, end), place in _lattice(letters, np.full(len(letters), letters.shape[1]), model, first - 1).items():
        total[:, end] += total[:, start] * (model.probabilities[place] + (UNKNOWN if end - start == 1 else 0))[:, :, None]
    return total


def _long_word_scores(words: list[str], model: LanguageModel) -> np.ndarray:
    """Logarithm of each word's probability in each language, for words of any length.

    Words are taken ``WIDTH`` letters at a time.  Each stretch starts from the
    probabilities at the last ``longest`` places before it, which is as far back
    as a piece can reach, so no way to cut a word is left out.
    """
    back = model.longest - 1
    filler = "\0" * back
    letters = np.frombuffer("".join(f"{filler}▁{word}" for word in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(word) + 1 for word in words], np.int64)
    stretches = -(-sizes // WIDTH)
    owner = np.repeat(np.arange(len(words)), stretches)
    done = WIDTH * (np.arange(len(owner)) - (np.cumsum(stretches) - stretches)[owner])
    starts = (np.cumsum(sizes + back) - sizes - back)[owner] + done
    ends = back + np.minimum(WIDTH, sizes[owner] - done)
    scores = np.zeros((len(words), len(model.languages)))
    begin = np.zeros((len(model.languages), model.longest, 1))
    begin[:, -1] = 1
    state = begin
    for first in range(0, len(owner), LONG_BLOCK):
        part = slice(first, first + LONG_BLOCK)
        steps = _transfers(letters[np.minimum(starts[part, None] + np.arange(back + WIDTH), len(letters) - 1)], model)
        # The last places of each stretch: rows, languages, places, first places.
        steps = steps[np.arange(len(steps))[:, None], ends[part, None] + np.arange(-back, 1)].transpose(0, 2, 1, 3)
        for word, before, step in zip(owner[part], done[part], steps, strict=True):
            state = step @ (state if before else begin)
            # The last place is always reachable, letter by letter, so it sets the scale.
            reached = np.maximum(state[:, -1:], 1e-300)
            state = state / reached
            scores[word] += np.log(reached[:, 0, 0])
    return scores


def word_scores(vocabulary: pa.Array, model: LanguageModel) -> np.ndarray:
    """Logarithm of each word's probability in each language, summed over all ways to cut it into pieces."""
    long = pc.greater_equal(pc.utf8_length(vocabulary), WIDTH).to_numpy(zero_copy_only=False)
    letters, length, word = _letters(vocabulary.filter(pa.array(~long)))
    reached = np.zeros((len(letters), len(model.languages)))
    for start in range(0, len(letters), BLOCK):
        part = slice(start, start + BLOCK)
        total = _forward(_lattice(letters[part], length[part], model), len(letters[part]), model.probabilities)
        reached[part] = np.log(np.maximum(total[np.arange(len(total)), length[part]], 1e-300))
    scores = np.zeros((len(vocabulary), len(model.languages)))
    scores[np.flatnonzero(~long)[word]] = reached
    if long.any():
        scores[long] = _long_word_scores(vocabulary.filter(pa.array(long)).to_pylist(), model)
    return scores


def _expected_counts(vocabulary: pa.Array, counts: np.ndarray, language: int, model: LanguageModel) -> np.ndarray:
    """How often each piece is expected in the counted words of one language.

    Longer words are learnt from in stretches of ``WIDTH`` letters.
    """
    letters, length, word = _letters(vocabulary)
    own = model.probabilities[:, language : language + 1]
    expected = np.zeros(len(own))
    for first in range(0, len(letters), BLOCK):
        part = slice(first, first + BLOCK)
        lattice = _lattice(letters[part], length[part], model)
        total = _forward(lattice, len(letters[part]), own)[:, :, 0]
        rest = np.zeros_like(total)
        rest[np.arange(len(rest)), length[part]] = counts[word[part]] / np.maximum(total[np.arange(len(rest)), length[part]], 1e-300)
        for (start, end), place in sorted(lattice.items(), key=lambda span: -span[0][1]):
            n = len(place)
            through = own[place, 0] * rest[:n, end]
            expected += np.bincount(place, total[:n, start] * through, minlength=len(own))
            rest[:n, start] += through + (UNKNOWN * rest[:n, end] if end - start == 1 else 0)
    return expected


def learn(docs: DataFrame, model_file: str, usable: Column | None = None, per_language: int = 500, rounds: int = 3) -> LanguageModel | None:
    """Fit a model for each ``lang`` of the documents where ``usable`` holds.

    About ``per_language`` documents of each language are read, chosen by a hash
    of ``doc_id``.  Rows without text or language are passed over.  Returns None
    when there are none.
    """
    labelled = docs.where(F.lit(True) if usable is None else usable).dropna(subset=["lang", "text"])
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = tuple(sorted(sizes))
    spark = docs.sparkSession
    shares = spark.createDataFrame([(lang, per_language / n) for lang, n in sizes.items()], "lang string, share double")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = labelled.join(F.broadcast(shares), "lang").where(draw < F.col("share"))
    token = F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")
    counts = sample.select("lang", token).where("word != ''").groupBy("lang", "word").count().persist()
    pieces, longest = piece_hashes(model_file)
    even = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    even[-1] = 0
    model = LanguageModel(languages, pieces, even, longest)
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(shared.value.probabilities)
            for batch in batches:
                for k, lang in enumerate(shared.value.languages):
                    own = batch.filter(pc.equal(batch.column("lang"), lang))
                    if own.num_rows:
                        total[:, k] += _expected_counts(own.column("word"), own.column("count").to_numpy(), k, shared.value)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["expected"])

        parts = counts.coalesce(8).mapInArrow(expect, "expected binary").collect()
        expected = sum(np.frombuffer(r.expected).reshape(even.shape) for r in parts) + 0.01
        expected[-1] = 0
        model = replace(model, probabilities=expected / expected.sum(axis=0))
    counts.unpersist()
    # Pieces that no language uses much only slow down the search.
    used = np.append(model.probabilities[:-1].max(axis=1) > 2 * model.probabilities[:-1].min(), True)
    return replace(model, pieces=pieces[used[:-1]], probabilities=model.probabilities[used])


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """The columns of ``docs`` except the text, with ``lang_pred`` and ``score``.

    Whole texts are scored; ``score`` is the probability of the predicted
    language among the learnt ones.  Texts that are null or hold no letter, and
    all texts when there is no model, get ``und`` and 0.
    """

    def make():
        def predict(texts: pa.Array) -> dict[str, object]:
            codes, vocabulary, offsets = words(texts)
            per_word = word_scores(vocabulary, model)
            owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
            sums = np.stack([np.bincount(owner, column[codes], minlength=len(texts)) for column in per_word.T], axis=1)
            best = sums.argmax(axis=1)
            score = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            known = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            names = np.where(known, np.array(model.languages, object)[best], UNDETERMINED)
            return {"lang_pred": pa.array(names, pa.string()), "score": np.where(known, score, 0.0)}

        return predict

    if model is None:
        return docs.drop("lang_pred", "score", text).withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    return with_text_results(docs, make, "lang_pred string, score double", text)
