"""Documents with nulls, repeated rows, ties and long texts, made up for tests."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, size string, doc int, component_id long, copies int"
PROSE = "the quick brown fox jumps over a lazy dog while seven wizards quietly mix boxes of jade liquor near old harbour walls"


def documents(spark):
    words = PROSE.split()
    varied = [" ".join(words[(i * k + k) % len(words)] + "aeiou"[(i + k) % 5] for k in range(40 + i)) for i in range(30)]
    rows = [(i, t, ("en", "fr", None)[i % 3], ("a", "b", None)[i % 3]) for i, t in enumerate(varied)]
    rows += [(100, None, "en", "a"), (101, "", "en", "a"), (102, " \t\n ", None, None), (None, varied[3], None, "a"), (None, None, None, None)]
    rows += [(103, varied[5], "en", "a"), (103, varied[5], "en", "a"), (104, "🦊 ß\n\nß", "de", "b"), (105, "x " * 30_000, "en", "a")]
    rows += [(106, " ".join(f"w{i}" for i in range(60_000)), "en", "a")]
    return spark.createDataFrame([(*r, 7, None, "s", 1, None, 5) for r in rows], SCHEMA)
