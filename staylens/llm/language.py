"""Language identification by compression.

For each language, a bounded sample of labelled texts becomes a dictionary
that zstandard may copy from. A text is compressed with every dictionary; the
language whose dictionary gives the smallest result is the text's. A text that
two dictionaries compress about equally well is rejected.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.tables import read_table

UNKNOWN = "und"
# The model reads at most about so many labelled texts of a language, and keeps so many bytes of them.
SAMPLE_TEXTS = 1000
SAMPLE_CHARS = 500
DICTIONARY_BYTES = 64 << 10
# Long texts are compressed in parts, so that each part is compared with the dictionary, not with the text before it.
PART_BYTES = 8 << 10
# zstandard stores a text as it is where compression saves too little. Copies of a short text save enough by
# themselves, so that what the dictionary saves on the first copy shows as well.
SHORT_BYTES = 256
# A text is rejected if the second best language needs less than this share of bytes more.
MIN_MARGIN = 0.001

# Blanks ASCII characters that aren't letters.
_FOLD = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def folded(text: str) -> bytes:
    """The lower-cased words of a text, single spaces between; punctuation, digits and layout say little of a language."""
    return b" ".join(text.lower().encode().translate(_FOLD).split())


def train_dictionaries(labelled: DataFrame, seed: int = 0) -> dict[str, bytes]:
    """One dictionary for each value of ``lang``, from a sample of the rows of (text, lang).

    Rows with a null text or lang don't count. The sample is bounded by
    SAMPLE_TEXTS and SAMPLE_CHARS for a language, however many rows there are.
    What is kept of it is drawn by a hash, so that each script and topic gets its share.
    """
    labelled = labelled.where("text is not null and lang is not null").select("lang", "text")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    part = F.substring("text", F.greatest(F.lit(1), F.length("text").cast("int") / 2 - SAMPLE_CHARS // 2).cast("int"), F.lit(SAMPLE_CHARS))
    sample = labelled.sampleBy("lang", {k: min(1.0, SAMPLE_TEXTS / n) for k, n in counts.items()}, seed)
    texts: dict[str, set[bytes]] = {k: set() for k in counts}
    for row in sample.select("lang", part.alias("part")).toLocalIterator():
        texts[row.lang].add(folded(row.part))
    return {k: b" ".join(sorted(v, key=lambda t: (zlib.crc32(t), t)))[-DICTIONARY_BYTES:] for k, v in sorted(texts.items())}


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Finds even matches of three bytes, and writes nothing but the compressed text."""
    parameters = zstandard.ZstdCompressionParameters(
        compression_level=1, strategy=zstandard.STRATEGY_GREEDY, min_match=3, search_log=4, window_log=17, hash_log=16,
        chain_log=16, write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    raw = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=raw, compression_params=parameters)


def closest(text: str | None, compressors: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float, float]:
    """The language of a text, its score and its margin.

    The margin is the share of bytes that the second best language needs more;
    the score halves the odds of a language for every byte it needs more than
    the best. Ties go to the first language in alphabetical order.
    """
    if not compressors or not text or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, 0.0
    data = folded(text)
    if len(data) < SHORT_BYTES:
        data = b" ".join([data] * 4)
    parts = [data[i:i + PART_BYTES] for i in range(0, len(data), PART_BYTES)]
    sizes = {k: sum(len(c.compress(p)) for p in parts) for k, c in compressors.items()}
    best, *others = sorted(sizes, key=lambda k: (sizes[k], k))
    least = sizes[best]
    score = 1 / sum(2.0 ** -min(1000, size - least) for size in sizes.values())
    return best, score, sizes[others[0]] / least - 1 if others else 1.0


def identifier(dictionaries: dict[str, bytes]) -> Callable[..., Column]:
    """A Spark function from a text to its language, score and margin."""

    @F.arrow_udf("lang string, score double, margin double")
    def identify(texts: pa.Array) -> pa.Array:
        compressors = {k: _compressor(d or b" ") for k, d in dictionaries.items()}
        found = [closest(t.as_py(), compressors) for t in texts]
        types = (pa.string(), pa.float64(), pa.float64())
        columns = zip(*found, strict=True) if found else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["lang", "score", "margin"])

    # Otherwise a filter on the result would compress every text a second time, in Python workers of its own.
    return identify.asNondeterministic()


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """Adds ``lang_pred``, ``score`` (0 to 1) and ``rejected`` to documents with a ``text`` column.

    A null text, one without letters, and any text where no language was
    learned are ``und`` and rejected. Columns of these names are replaced, all
    others stay; repeated rows each get their own result.
    """
    found = docs.withColumn("_found", identifier(dictionaries)("text"))
    return found.withColumns({
        "lang_pred": F.col("_found.lang"),
        "score": F.col("_found.score"),
        "rejected": (F.col("_found.lang") == UNKNOWN) | (F.col("_found.margin") < min_margin),
    }).drop("_found")


def held_out() -> Column:
    """Whether a document is kept from learning: a fixed quarter, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, by a model that never saw the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    dictionaries = train_dictionaries(docs.where(~held_out()))
    return identify_languages(docs.drop("lang"), dictionaries).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )
