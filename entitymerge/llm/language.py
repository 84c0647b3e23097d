"""Language identification by prediction with partial matching.

Every language gets a tree of byte contexts of up to ``order`` bytes.  A
context predicts the next byte by its counts; an unseen byte costs an escape
and is predicted by the next shorter context, without the bytes that the
longer one has already ruled out.  After training, the statistics are frozen:
a text's code length in bits is a sum over its bytes, and the language with
the shortest code wins.

Frozen trees can be compiled.  Bytes fall into few classes (letters without
case, one class for all other ASCII, the commonest bytes outside ASCII), so
the code length of a byte after any context is one entry of a dense table,
and a whole column of texts is scored by array look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitymerge.llm.text_arrays import blocks

UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """``classes`` maps bytes to their class, ``bits[context and byte, language]`` holds code lengths."""

    languages: list[str]
    classes: np.ndarray
    bits: np.ndarray
    order: int
    n_classes: int


def _fold() -> np.ndarray:
    fold = np.arange(256, dtype=np.uint8)
    for b in range(128):
        fold[b] = ord(chr(b).lower()) if chr(b).isalpha() else 32
    return fold


def _codes(symbols: np.ndarray, at: np.ndarray, order: int, base: int, blank: int) -> np.ndarray:
    """The last ``order + 1`` symbols up to each place as one number; texts start after blanks."""
    n = len(symbols)
    code = symbols.astype(np.int64 if base > 200 else np.int32)
    out = code.copy()
    weight = 1
    starts = at[:-1][np.diff(at) > 0]
    ends = at[1:][np.diff(at) > 0]
    for back in range(1, order + 1):
        weight *= base
        before = np.full(n, blank, code.dtype)
        before[back:] = code[: n - back]
        for k in range(back):
            place = starts + k
            before[place[place < ends]] = blank
        out += before * weight
    return out


def _counts(order: int):
    fold = _fold()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.asarray(batch.column("lang").to_pylist(), dtype=object)
            for lang in sorted(set(langs)):
                texts = batch.column("text").filter(pa.array(langs == lang))
                for _, _, data, at in blocks(texts):
                    if len(data):
                        grams, n = np.unique(_codes(fold[data], at, order, 256, 32), return_counts=True)
                        yield pa.RecordBatch.from_pydict(
                            {"lang": pa.array([lang] * len(n), pa.string()), "gram": grams.astype(np.int64), "n": n.astype(np.int64)})

    return count


def train(
    documents: DataFrame, *, order: int = 3, n_classes: int = 40, documents_per_language: int = 1500,
    key: str = "doc_id",
) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is null teach nothing.

    About ``documents_per_language`` documents are used of each language,
    chosen by a hash of ``key``, so what reaches the driver is bounded by the
    number of languages and the contexts of that sample.  The table has
    ``n_classes ** (order + 1)`` entries for each language.
    """
    labelled = documents.select(F.col(key).alias("key"), "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    chosen = F.lit(False)
    for lang, size in sizes.items():
        share = min(1.0, documents_per_language / size)
        chosen = chosen | ((F.col("lang") == lang) & (F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(share * 1_000_000)))
    grams = (
        labelled.where(chosen).select("text", "lang")
        .mapInArrow(_counts(order), "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow().combine_chunks()
    )
    lang = grams["lang"].combine_chunks().dictionary_encode()
    names = np.array(lang.dictionary.to_pylist(), object)
    return compile_model(names, lang.indices.to_numpy(), grams["gram"].to_numpy(), grams["n"].to_numpy(), order, n_classes)


def compile_model(names: np.ndarray, lang: np.ndarray, gram: np.ndarray, n: np.ndarray, order: int, n_classes: int) -> LanguageModel:
    """Turn counted byte runs of ``order + 1`` bytes into the table of code lengths; ``lang`` holds places in ``names``."""
    by_byte = np.bincount(gram & 255, weights=n, minlength=256) if len(gram) else np.zeros(256)
    by_byte[32] = 0
    common = [b for b in np.argsort(-by_byte, kind="stable")[: n_classes - 2] if by_byte[b] > 0]
    folded = np.ones(256, np.uint8)  # 0: blanks and punctuation, 1: rare bytes
    folded[32] = 0
    folded[common] = np.arange(2, 2 + len(common))
    classes = folded[_fold()]
    code = np.zeros(len(gram), np.int64)
    for back in range(order, -1, -1):
        code = code * n_classes + folded[(gram >> (8 * back)) & 255]
    languages = sorted(names)
    bits = np.zeros((n_classes ** (order + 1), len(languages)), np.float32)
    for column, name in enumerate(languages):
        own = names[lang] == name if len(lang) else np.zeros(0, bool)
        # Single precision: the table is the largest thing that the driver holds.
        full = np.bincount(code[own], weights=n[own], minlength=n_classes ** (order + 1)).astype(np.float32)
        p = np.full((1, n_classes), 1 / n_classes, np.float32)
        for length in range(order + 1):
            seen = full.reshape(-1, n_classes**length, n_classes).sum(axis=0)
            p = np.tile(p, (len(seen) // len(p), 1))  # a context's shorter one is its last bytes
            total, kinds = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
            left = np.where(seen > 0, 0, p).sum(axis=1, keepdims=True)
            escape = np.where(left > 0, kinds / np.maximum(total + kinds, 1), 0)
            known = seen / np.maximum(total + np.where(left > 0, kinds, 0), 1)
            p = np.where(total == 0, p, np.where(seen > 0, known, escape * p / np.where(left > 0, left, 1)))
        bits[:, column] = -np.log2(np.maximum(p, 1e-12)).reshape(-1)
    return LanguageModel(languages, classes, bits, order, n_classes)


def code_lengths(model: LanguageModel, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Bits that each text of a block takes in each language."""
    out = np.zeros((len(at) - 1, len(model.languages)))
    filled = np.flatnonzero(np.diff(at) > 0)
    if len(filled):
        codes = _codes(model.classes[data], at, model.order, model.n_classes, 0)
        for column in range(len(model.languages)):
            out[filled, column] = np.add.reduceat(model.bits[:, column][codes].astype(np.float64), at[filled])
    return out


def identify(documents: DataFrame, model: LanguageModel, *, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Predict the language of every whole ``text``.

    Returns the columns ``keep``, then ``lang_pred`` and ``score``: the
    probability of that language if all were equally likely beforehand.  A
    text that is null or has no letter, or a model without languages, gives
    ``und`` and 0.  Ties go to the first language in alphabetical order.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
        if model.languages:
            for row, end, data, at in blocks(texts):
                bits = code_lengths(model, data, at)
                best[row:end] = bits.argmin(axis=1)
                score[row:end] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
        letters = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False))
        best[~letters], score[~letters] = len(names) - 1, 0
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang_pred", "score"])

    # Only texts go to Python and only predictions come back.
    found = F.arrow_udf(predict, "lang_pred string, score double")(F.col("text"))
    return documents.select(*[F.col(c).alias(f"_keep{i}") for i, c in enumerate(keep)], found.alias("_found")).select(
        *[F.col(f"_keep{i}").alias(c) for i, c in enumerate(keep)], "_found.lang_pred", "_found.score")
