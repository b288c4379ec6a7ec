"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq

from evenkeel.frames import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "  two   words \n",
    "a\0b \x1f c\u0085 d  e  f　 g h",
    "İSTANBUL ΟΔΟΣ Straße é ́x ﬁn ▁ ▁▁ a▁ b",
    "漢字 だけ 한글 текст 🦉 👩‍👩‍👧 �",
    "it's we'LL 'd ''s 1234567 3.14 #$%& <s> </s> <unk> <0x41>",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|><|ENDOFTEXT|> </w>",
    "x;\r\n\r\n" + " " * 45 + "y\n\n\n \n",
    "a" * 3001 + " " + "ab" * 1500,
]


def prose(seed, words=80):
    """Generate text that mixes pseudowords with English stop words, about 12 words per line."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tus pa del vo shi na gor et".split()

    def generate_word(position):
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in"]) + " "
        return "".join(rng.choices(syllables, k=rng.randint(2, 4))) + (
            " " if position % 12 else ".\n"
        )

    return "".join(map(generate_word, range(1, words + 1))).strip()


def generate_fuzz_texts(count=300):
    """Generate random strings from fragments that commonly expose tokenizer bugs."""
    rng = random.Random(0)
    fragments = [*"  \n\r\taabeinst'.=-7é字🦉▁ ́", "  ", "the", "ing", "<|endoftext|>"]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(count)]


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, None, "made up", text and len(text) or None)
        for doc_id, text in zip(ids, texts)
    ]
    return create_small_df(spark, rows, DOCUMENT_SCHEMA)


def collect_sorted_by_id(df):
    """Collect a DataFrame's rows, sorted by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def read_column_by_key(data_dir, table_name, column_name):
    """Read one column of a Parquet table into a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table[column_name].to_pylist()))
