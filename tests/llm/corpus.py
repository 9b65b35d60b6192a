"""Helpers for building small test corpora. All texts are synthetic."""

import random

from tablewright.frames import create_local_frame
from tests.helpers import records

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    "12 345 ... #$%",
    "a b c a b c a b c\n\n a\n a\n \n \nx\r\nx",
    "no break space\x1cand\x85more\x00nul",
    "ÉCOLE école école İstanbul ΟΔΟΣ ǅ ﬁ J̌ ́start K",
    "漢字とかな。한국어 🙂🙂 𝔘𝔫𝔦",
    "it's they'RE we'll ''s '' x<|endoftext|>y <|startoftext|> <|ENDOFTEXT|> </w>",
    "a" * 30_000,
    " ".join(f"w{i % 977}" for i in range(60_000)),
    "two words",
]


def create_documents_df(spark, texts):
    return create_local_frame(spark, enumerate(texts), "doc_id bigint, text string")


def by_id(df, key="doc_id"):
    rows = records(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def generate_text(seed, num_words, alphabet="etaoinshr"):
    """Generate seeded random words from ``alphabet``, grouped into eight-word sentences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 5))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 8 == 7) for i, word in enumerate(words))
