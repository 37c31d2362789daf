"""Small synthetic corpora for tests. All texts are generated from random syllables."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es or nt ea ti st ou ing".split(),
    "de": "sch ein ung keit ber ge ach ü ö ä ß pf tz lich heit ver ie au".split(),
    "el": "κα το μη ρο σι λε πα θε ου αι νο δι".split(),
}
COMMON_WORDS = {
    "en": "the of and to a in is it".split(),
    "de": "der die und zu den von mit".split(),
    "el": "και το να η του με".split(),
}

# Column names that operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    "row row_hash kept reason words n_words digest run best block size id group shared prefix "
    "passages remainder text_crc32 start end ids partition join_salt score grade common_words "
    "payload content original windows"
).split()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered_words(text):
    return [word.encode().lower() for word in words_of(text)]


def generate_text(seed, num_words, lang="en"):
    """Generate sentences totalling `num_words` words, about 40% of them common words."""
    rng, words = random.Random(f"{seed} {lang}"), []
    for position in range(num_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        word = rng.choice(COMMON_WORDS[lang]) if rng.random() < 0.4 else word
        words.append({0: word.capitalize(), 11: f"{word}."}.get(position % 12, word))
    return " ".join(words)


def replace_words(text, *positions):
    """Return the text with the words at the given positions replaced."""
    words = words_of(text)
    for position in positions:
        words[position] = f"edit{position}of{'x'.join(map(str, positions))}"
    return " ".join(words)


def edge_case_rows():
    """Return `(doc_id, text)` rows with nulls, blanks, very long text, and duplicate rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, generate_text("twice", 80)),
        (4, generate_text("twice", 80)),
        (5, generate_text("one version", 70)),
        (5, generate_text("another version", 70)),
        (None, generate_text("nameless", 60)),
        (None, None),
        (-(2**63), "\x00 😀 é "),
        (2**63 - 1, generate_text("long", 60_000)),
        (6, "x" * 100_000),
    ]


def make_documents(spark, rows, num_partitions=3):
    """Build a DataFrame from texts (assigned IDs from 0) or `(doc_id, text[, lang])` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    lengths = [None if row[1] is None else len(row[1]) for row in rows]
    records = [
        dict(zip(SCHEMA.names, row), n_chars=length)
        for row, length in zip(rows, lengths)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(
        num_partitions
    )


def with_clashing_columns(df):
    return df.withColumns({name: lit(name) for name in [*CLASHING_COLUMNS, "a.b"]})
