"""Small synthetic corpora for tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tickfold.sources.frames import create_local_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "en": "th er ing an ou st ly wh".split(),
    "de": "sch ung ei keit ü ver zu pf".split(),
    "ru": "ст ов ени пр ль ка то ж".split(),
}

# Synthetic texts that intentionally exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "a ",
    "  two  blanks \n\n and lines\n",
    "it's 3.14, isn't it?.. e.g.,x",
    "no\xa0break\xa0 \N{IDEOGRAPHIC SPACE} wide\N{LINE SEPARATOR}  line\x85 end▁ x",
    "<|endoftext|> inside <|endoftext|>text  <|startoftext|>.",
    "Été \u0301mark ΣΟΦΟΣ İstanbul ß",
    "日本語の文章には空白がない。" * 40,
    "😀 👨\u200d👩\u200d👧 nul\x00byte \x1f sep",
    "x" * 5000,
]


def generate_text(rng: random.Random, words: int, lang: str = "en") -> str:
    """Generate space-separated words of one to four random syllables each."""
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, ...)`` tuples. Language and source default to null."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return create_local_dataframe(spark, padded_rows, SCHEMA).repartition(partitions)


def with_conflicting_columns(docs: DataFrame, *column_names: str) -> DataFrame:
    """Add a column with a dotted name, plus columns whose names collide with an operator's."""
    return docs.selectExpr(
        "*", *[f"'kept' AS `{name}`" for name in ("a.b", *column_names)]
    )


def make_edge_case_rows(seed: int = 0) -> list[tuple]:
    """Build rows with edge-case, random and very long texts, a duplicate row, and duplicate and null ids."""
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 300)) for _ in range(20)),
        generate_text(rng, 40_000),
    ]
    rows = [(3 * i - 5, text) for i, text in enumerate(texts)]
    return [
        *rows,
        rows[-2],
        (rows[-3][0], generate_text(rng, 70)),
        (None, generate_text(rng, 60)),
    ]
