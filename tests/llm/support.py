"""Small test corpora. All texts are synthetic, and the edge cases are intentionally malformed."""

import random

from pyspark.sql.functions import lit

from tableferry.execution import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n\n",
    "a",
    "two  spaces,\ttab\r\nand trailing   ",
    "  it's Bob's, they'LL say 'd",
    "no\u00a0break \u00a0 wide\u2003 \u3000space \u0085 next\u2028 line",
    "Zoë naïve İSTANBUL ΟΔΟΣ e\u0301 \u0301 ß ﬁ",
    "漢字かな交じり文 😀🧑‍🚀 \U00020000\U0010ffff",
    "nul\x00byte \x1c\x7f 1234567 3.14",
    "<|endoftext|> and <s> in \u2581a \u2581 text",
]

# Column names that the operators use internally, plus some that need quoting.
CLASHING_NAMES = (
    "spans start end lines words place shingle first component component_id kept score lang_pred n_tokens token_ids "
    "input registers rank cell address rule count whitened size origin row rate copies target segment conversation "
    "text_id text_id_key meta.url back`tick"
).split()


def random_text(seed, n_words, vocab_size=3000):
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size):x}" for _ in range(n_words))


def with_clashing_columns(df):
    return df.withColumns({name: lit("unrelated") for name in CLASHING_NAMES})


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from `(doc_id, text)` rows, with extra columns to test for name collisions."""
    return with_clashing_columns(
        create_local_df(spark, rows, "doc_id bigint, text string").repartition(
            num_partitions
        )
    )


def with_edge_case_rows(texts):
    """Assign IDs to `texts` and the edge cases, then add a duplicate row, a copy with a null ID and an all-null row."""
    rows = [
        (3 * index - 6, text) for index, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    return [*rows, rows[0], (None, texts[0]), (None, None)]
