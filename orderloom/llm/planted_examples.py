"""Synthetic training data for bootstrapping a PII tagger on an unlabelled corpus.

Synthetic values and hard negatives are injected into passages sampled from the corpus. The tagger learns what
ordinary text in that corpus looks like, and no real personal data is needed. Hand-labelled rows can be appended.
"""

from __future__ import annotations

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.llm.personal_data import SPANS_SCHEMA, Span
from orderloom.llm.tasks import sanitize_text

DEFAULT_EXAMPLE_COUNT = 2400

_PASSAGE_CHARS = 120
# In the patterns below, each placeholder expands to a random character from its set, and "~" to a capitalised word.
_PLACEHOLDERS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "%": string.digits + "abcdef",
    "*": string.digits + string.ascii_letters,
}
# Value patterns and context templates for each kind.
_PATTERNS_BY_KIND = {
    "account": (
        [
            "###-##-####",
            "#" * 16,
            "#### #### #### ####",
            "####-####-####-####",
            "^^## #### #### #### #### ##",
        ],
        ["{}", "{}", "{}", "account {}", "IBAN: {}", "SSN {}"],
    ),
    "address": (
        [
            "### ~ Street",
            "## ~ Road",
            "#### ~ Avenue",
            "# ~ ~ Lane",
            "## rue ~",
            "Calle ~ ##",
            "~ Straße ##",
        ],
        ["{}", "lives at {}", "Address: {}", "send it to {}"],
    ),
    "birth_date": (
        ["##/##/19##", "19##-##-##", "##.##.19##", "## ~ 19##"],
        [
            "born {}",
            "born on {}",
            "DOB: {}",
            "date of birth: {}",
            "geboren am {}",
            "née le {}",
            "nacido el {}",
        ],
    ),
    "local_phone": (
        ["(###) ###-####", "###-###-####", "0## #### ####", "0# ## ## ## ##"],
        ["{}", "call {}", "Tel. {}", "phone: {}"],
    ),
    "person": (
        ["~ ~", "~ ~", "~ ^. ~", "~ ~-~"],
        [
            "Mr. {}",
            "Mrs. {}",
            "Ms. {}",
            "Dr. {}",
            "my name is {}",
            "Dear {},",
            "Frau {}",
            "Monsieur {}",
            "Señora {}",
        ],
    ),
    "secret": (
        ["%" * 32, "%" * 40, "*" * 16, "*" * 24, "*" * 36],
        ['token = "{}"', "api_key={}", "password: {}", "secret '{}'", "Bearer {}"],
    ),
}
_HARD_NEGATIVE_PATTERNS = [
    *(
        "~ ~",
        "~. ~ ~.",
        "the ~ ~ ~",
        "in ~, ~",
        "^^^ ~ ~",
        "^^ ^^-^^ #.#",
        "~ ~ ~ ~ ~",
        "^^^^^ ^^^^^^^!",
    ),
    *("^. ~", "~. ^. ~", "^. ^. ~", "~ ^. ~", " ".join("~" * 12), " ".join("~" * 30)),
    *(
        "version #.#",
        "~ #.",
        "in 19##",
        "on ##/##/20##",
        "20##-##-##",
        "## ~ 20##",
        "19##-19##",
        "##:##",
    ),
    *(
        "$###.##",
        "page ###",
        "###,###",
        "## ~",
        "ISBN 978-#-###-#####-#",
        "commit " + "%" * 40,
        "md5 " + "%" * 32,
    ),
    # These fixed formats are matched by regex rather than by the CRF.
    *("+# (###) ###-####", "+## ## #### ####", "###.##.#.###", "%%%%.##@%%%%.example"),
]


def _fill_pattern(pattern: str, rng: random.Random) -> str:
    def generate_word() -> str:
        syllables = (
            rng.choice("bdfghklmnprstvz") + rng.choice("aeioué")
            for _ in range(rng.randint(2, 4))
        )
        return "".join(syllables).capitalize()

    return "".join(
        generate_word() if char == "~" else rng.choice(_PLACEHOLDERS.get(char, char))
        for char in pattern
    )


def inject_synthetic_value(passage: str, rng: random.Random) -> tuple[str, list[Span]]:
    """Return the possibly truncated passage with a hard negative and a PII value inserted, and that value's span."""
    words = passage.split()
    del words[rng.randint(0, 2 * len(words)) :]
    words.insert(
        rng.randint(0, len(words)),
        _fill_pattern(rng.choice(_HARD_NEGATIVE_PATTERNS), rng),
    )
    kind = rng.choice(list(_PATTERNS_BY_KIND))
    index = rng.randint(0, len(words))
    pattern, template = map(rng.choice, _PATTERNS_BY_KIND[kind])
    prefix, suffix = template.split("{}")
    before = " ".join([*words[:index], prefix])
    value = _fill_pattern(pattern, rng)
    return before + value + " ".join([suffix, *words[index:]]), [
        (kind, len(before), len(before) + len(value))
    ]


def _sample_passages(docs: DataFrame, count: int) -> list[str]:
    """Sample up to ``count`` passages by hash, one per text, skipping any that look like they contain PII."""
    fraction = min(1.0, 2 * count / max(docs.count(), 1))
    sample = docs.where(F.xxhash64("text") / float(2**64) + 0.5 <= fraction).select(
        sanitize_text("text").alias("text")
    )
    start = (
        F.pmod(F.hash("text"), F.greatest(F.length("text") - _PASSAGE_CHARS, F.lit(1)))
        + 1
    )
    passages = sample.select(
        F.substr("text", start, F.lit(_PASSAGE_CHARS)).alias("text")
    )
    clean_passages = passages.where(~F.col("text").rlike("@|[0-9]{2}")).orderBy(
        F.xxhash64("text")
    )
    return [row.text for row in clean_passages.head(count)]


def generate_synthetic_examples(
    docs: DataFrame, count: int = DEFAULT_EXAMPLE_COUNT, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans`` for ``fit_tagger``, deterministically for any input order.

    If ``docs`` has no usable ``text``, the values are generated without a surrounding passage.
    """
    passages = _sample_passages(docs, count) or [""]
    rng = random.Random(seed)
    schema = StructType.fromDDL(f"text string, spans {SPANS_SCHEMA}")
    rows = [
        dict(
            zip(schema.names, inject_synthetic_value(passages[i % len(passages)], rng))
        )
        for i in range(count)
    ]
    return docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
