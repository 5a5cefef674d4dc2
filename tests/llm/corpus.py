"""Small test corpora. All text in these tests is synthetic."""

import random

from tests.rows import frame

DOCS_SCHEMA = "doc_id long, text string"

# Synthetic texts that tend to break tokenizers and word splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "One  two   THREE" + " " * 37 + "four ",
    "It's 12.5%, isn't it?! ...'s A.'ll",
    "<s> </s> <unk> <0x41> a<|endoftext|>. <|startoftext|>!",
    "▁marked ▁▁ twice▁",
    "ÉCOLE école ́ J̌ ΟΔΟΣ. İstanbul ﬁn",
    "日本語のテキスト 👩‍👩‍👧 \U0010ffff",
    "no\xa0break em\x85next\x1fsep\x00nul",
    "if (x) {\r\n\treturn;\r\n}\r\n",
    "ab" * 3000,
]

# Column names that collide with the columns the operators create.
CONFLICTING_COLUMNS = """bits chunk copies count fold hash host measured n_tokens part pieces place root row_key rule score spans
    toxic words wrapper _salt capture lang_pred perspective pattern cell""".split()


def documents(spark, texts, first_id=0):
    return frame(spark, DOCS_SCHEMA, *enumerate(texts, first_id)).repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS), "1 AS `with.dot`"
    )


def prose(
    seed: int, words: int, syllables=("ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo")
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )
