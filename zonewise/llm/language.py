"""Language identification by compression.

Each language is a dictionary of sample text.  A text is compressed with one
dictionary after another; the language whose dictionary leaves the fewest
bytes has the most in common with it.  Samples and texts are reduced to their
lower-case letters first, so that symbols, digits and capitals do not count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.llm.columns import add_columns

UNKNOWN = "und"
_WORDS = regex.compile(r"[\p{L}\p{M}]*\p{L}[\p{L}\p{M}]*")
#: Characters of sample text for each language.
DICTIONARY_CHARS = 30_000
#: Matches count from three bytes on: languages differ in short runs of letters.
SETTINGS = zstandard.ZstdCompressionParameters.from_level(9, min_match=3, write_content_size=0)
#: A text is accepted if the second-best language needs so many more bytes, as a share of the best.
MARGIN = 0.01
#: Bytes compressed at a time.  A dictionary saves a bounded number of bytes, so each block of a long text needs it anew.
BLOCK_BYTES = 4_000


def language_samples(docs: DataFrame, text: str = "text", lang: str = "lang", most_chars: int = DICTIONARY_CHARS) -> dict[str, str]:
    """About most_chars characters of text for each language, drawn over all rows by a hash of the text.

    Each row gives 2,000 characters at most, from a place chosen by the same
    hash, so that neither a long text nor a common opening makes up a dictionary.  The most common language comes first.  What reaches the driver is bounded by most_chars
    for each language.  Rows without language or text are left out.
    """
    part = F.substring(text, (F.pmod(F.xxhash64(text), F.greatest(F.length(text) - 2000, F.lit(0)) + 1) + 1).cast("int"), F.lit(2000))
    known = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(F.col(lang).alias("lang"), part.alias("part"), F.xxhash64(text).alias("h"))
    totals = {r.lang: r.n for r in known.groupBy("lang").agg(F.sum(F.length("part")).alias("n")).collect()}
    if not totals:
        return {}
    share = F.create_map(*(F.lit(x) for k, n in totals.items() for x in (k, min(1.0, 1.2 * most_chars / n))))
    drawn = known.where(F.pmod("h", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).distinct()
    out: dict[str, list[str]] = {k: [] for k in totals}
    for r in sorted(drawn.collect(), key=lambda r: (r.h, r.part)):
        out[r.lang].append(r.part)
    return {k: "\n".join(out[k])[:most_chars] for k in sorted(totals, key=lambda k: (-totals[k], k)) if out[k]}


def letters(text: str) -> str:
    """The words of a text in lower case, without anything but letters and their marks."""
    return " ".join(_WORDS.findall(text.lower()))


def classify(samples: dict[str, str]):
    """A function from a text to its language, the share of bytes saved over the second best, and a score."""
    known = []
    for k, sample in samples.items():
        content = zstandard.ZstdCompressionDict(letters(sample).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(compression_params=SETTINGS)
        known.append((k, zstandard.ZstdCompressor(dict_data=content, compression_params=SETTINGS)))

    def run(text: str | None) -> tuple[str, float, float]:
        coded = letters(text).encode() if text and known else b""
        if not coded:
            return UNKNOWN, 0.0, 0.0
        blocks = [coded[at:at + BLOCK_BYTES] for at in range(0, len(coded), BLOCK_BYTES)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks), i) for i, (_, c) in enumerate(known))
        margin = (sizes[1][0] - sizes[0][0]) / sizes[0][0] if len(sizes) > 1 else 1.0
        return known[sizes[0][1]][0], margin, 1 / (1 + (len(sizes) - 1) * math.exp(-40 * margin))

    return run


def identify_languages(docs: DataFrame, samples: dict[str, str], text: str = "text", margin: float = MARGIN,
                       keep: Sequence[str] | None = None) -> DataFrame:
    """Add language, its margin and score (0 to 1), and whether it is accepted: the margin is not too narrow.

    A text that is null or has no letter gets "und" and is not accepted.
    Between languages with equal sizes the first in samples is named.
    """
    def compute():
        one = classify(samples)

        def run(part: pa.RecordBatch) -> list[pa.Array]:
            found = [one(t) for t in part.column(text).to_pylist()]
            names, margins, scores = zip(*found, strict=True)
            return [pa.array(names, pa.string()), pa.array(margins, pa.float64()), pa.array(scores, pa.float64()),
                    pa.array([k != UNKNOWN and m >= margin for k, m in zip(names, margins, strict=True)])]
        return run

    return add_columns(docs, compute, "language string, language_margin double, language_score double, language_accepted boolean", text=text, keep=keep)
