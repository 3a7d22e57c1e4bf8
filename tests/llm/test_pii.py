"""Test format-based PII detection against reference regexes, and bootstrapped identifier detection.

All addresses, numbers, account names and passwords here are synthetic test data.
"""

import random
import re
from collections import Counter

from pyspark.sql.functions import (
    array_contains,
    col,
    lit,
    pmod,
    regexp_extract,
    xxhash64,
)

from tests.comparison import collect_row_counts, physical_plan
from tests.llm.made_up import documents, prose
from wardledger.llm import frames
from wardledger.llm.pii import BootstrapSettings, detect_pii, mask_pii
from wardledger.llm.pii_spans import find_format_spans, mask_spans


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def token_spans(text):
    return [
        ("identifier", *match.span(1))
        for match in re.finditer(r'(?i)token = "(\w+)', text)
    ]


def test_format_spans_match_reference_regexes(spark):
    rng = random.Random(7)
    parts = "a@b.c x_y @ . .d - + ( ) 1 25 256 0000000000007 1.2.3.4 +1 4111111111111111 555-0100 é 😀".split()
    texts = [
        "".join(rng.choices([*parts, " ", " ", "\n"], k=rng.randint(0, 25)))
        for _ in range(3000)
    ]
    texts += [
        None,
        "a@b.c_d@e.f",
        "4111 1111-1111 1111",
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "x@y.z, " * 5000,
    ]
    spans_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", find_format_spans(col("text"))
    )
    assert {
        doc_id: list(map(tuple, spans)) for doc_id, spans in spans_df.collect()
    } == dict(enumerate(map(plain_spans, texts)))


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        "\ufeff😀 a@b.co\ufeff é 10.0.0.1": "\ufeff😀 [EMAIL]\ufeff é [IP]",
        "+4222222222222 and 1.2.3.4@mail.example": "[PHONE] and [IP]",
        "4111111111111112, 300.1.1.1": "4111111111111112, 300.1.1.1",
        "": "",
        None: None,
    }
    masked_df = documents(spark, list(enumerate(cases))).select(
        "text", mask_spans(col("text"), find_format_spans(col("text")))
    )
    assert dict(masked_df.collect()) == cases


def test_bootstrapping_masks_unseen_identifiers_without_python_udfs(spark, monkeypatch):
    plans, materialize = [], frames.materialize
    monkeypatch.setattr(
        frames,
        "materialize",
        lambda df, *args: plans.append(physical_plan(df)) or materialize(df, *args),
    )
    rng = random.Random(8)
    accounts = [f"walker_{number}" for number in range(8)]
    cases = [(f"Write to user{n}@mail.example", "Write to [EMAIL]") for n in range(60)]
    cases += [(f"write to: {name}", "write to: [IDENTIFIER]") for name in accounts]
    # No seed appears in this context, so the pattern can only be learned from the account names.
    cases += [
        (f"Signed in as {name}", "Signed in as [IDENTIFIER]")
        for name in [*accounts, "stranger77"]
    ]
    cases += [(f"the user{n}@mail.example", "the [EMAIL]") for n in range(10)]
    cases += [
        (text, text)
        for text in [
            "the model X1000-b",
            "the X1000-b",
            "write to everyone",
            *["the cat"] * 100,
        ]
    ]
    cases = [
        tuple(f"{prefix} {text} {suffix}" for text in case)
        for case in cases
        for prefix, suffix in [(prose(rng, 4), prose(rng, 4))]
    ]
    cases += [
        (text, text)
        for text in (
            None,
            "",
            "a" * 200_000 + "@",
            "7" * 200_000,
            "a." * 100_000 + "é1",
        )
    ]

    rows = [(doc_id % 150 or None, *case) for doc_id, case in enumerate(cases)]
    rows += rows[60:62]
    input_df = documents(spark, [row[:2] for row in rows])
    masked_df = mask_pii(input_df)
    assert masked_df.dtypes == input_df.dtypes
    assert collect_row_counts(masked_df.select("doc_id", "text")) == Counter(
        (doc_id, text) for doc_id, _, text in rows
    )
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop",
        "".join([*plans, physical_plan(masked_df)]),
    )


def test_credential_assignments_seed_new_context_patterns(spark):
    rng = random.Random(9)
    keys = [f"k{rng.getrandbits(96):024x}9" for _ in range(5)]
    templates = [
        'DB_PASSWORD="{}"',
        "'api_key': '{}'",
        "https://host.example/?token={}&page",
        "secret :\t{}",
    ]
    cases = [
        (template.format(key), template.format("[IDENTIFIER]"))
        for template, key in zip(templates, keys)
    ]
    # The last key never appears in an assignment, so it can only be detected from the preceding word.
    cases += [(f"Bearer {key}", "Bearer [IDENTIFIER]") for key in keys]
    non_credentials = [
        "token = the_token_after_this_one",
        "secret: route66",
        "token = 10000000000000000000000",
        "commit = 0123456789abcdef0123456789abcdef",
        "password =" + " " * 100_000,
    ]
    cases += [(text, text) for text in non_credentials]
    masked_df = mask_pii(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    )
    assert [row.text for row in masked_df.orderBy("doc_id").collect()] == [
        text for _, text in cases
    ]


def test_bootstrapping_from_seed_access_tokens_detects_remaining_tokens(
    spark, large_dir
):
    corpus = frames.read_corpus_table(spark, large_dir, "documents")
    tokens_df = corpus.select(
        "doc_id", regexp_extract("text", r'(?i)token = "(\w+)', 1).alias("value")
    ).where("value != ''")
    seeds_df = tokens_df.where(pmod(xxhash64("value"), lit(4)) > 0)
    spans_df = detect_pii(corpus, seeds_df, BootstrapSettings(credential_names=()))
    detected_df = spans_df.where(array_contains("spans.kind", "identifier"))
    assert seeds_df.count() < tokens_df.count()
    assert collect_row_counts(detected_df.select("doc_id")) == collect_row_counts(
        tokens_df.select("doc_id")
    )
