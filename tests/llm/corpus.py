"""Small synthetic corpora, including edge cases that every operator must handle."""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ing tion ble wh".split(),
    "de": "sch ung keit ein ver ach ü pf tz lich ge ß".split(),
    "fr": "eau ment que oi é è aux elle ier ç tre".split(),
    "ru": "ко ст но ра ль ени пр ова ть".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "12345 !!! ...",
    "ÉCOLE école İstanbul ǅ e\u0301 \u00a0no\u00a0break \u2003em\u3000wide \x85 \x1c\x1f",
    "😀 𝔘nicode 日本語のテキスト。句読点、\x00 nul",
    "it's  they'll   I'VE <|endoftext|>\n\n\n  indented\r\n",
]


def generate_text(rng: Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def make_document_table(
    texts: list, ids: list | None = None, langs: list | None = None
) -> pa.Table:
    ids = ids or list(range(len(texts)))
    langs = langs or [None] * len(texts)
    return pa.table(
        [
            ids,
            texts,
            langs,
            [None] * len(texts),
            [text and len(text) or 0 for text in texts],
        ],
        DOCUMENT_SCHEMA,
    )


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, langs: list | None = None
) -> DataFrame:
    return spark.createDataFrame(make_document_table(texts, ids, langs)).coalesce(2)


def write_data_dir(data_dir, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[id_col] is not None, row[id_col]))
