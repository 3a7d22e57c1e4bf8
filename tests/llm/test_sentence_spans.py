"""Test sentence span deduplication against hand-computed cases and a brute-force reference."""

import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import collect_row_counts, session_settings
from tests.llm.made_up import documents, prose
from wardledger.llm.sentence_spans import remove_repeated_spans, split_sentences

PASSAGE = "The ferry leaves at dawn. It calls at both islands! Is there a later one? "


@given(st.text('ab .!"\n。'))
def test_split_sentences_is_lossless(text):
    assert "".join(split_sentences(text)) == text


def test_sentence_boundaries():
    sentences = ["\n It is 3.5 m. ", 'Say "no!" ', "A title\n\n", "终。", "Last"]
    assert split_sentences("".join(sentences)) == sentences


def test_sentence_dedup_matches_hand_computed_cases(spark):
    long_sentence = prose(random.Random(5), 60) + "."
    cases = [
        (1, f"Own start. {PASSAGE}", f"Own start. {PASSAGE}", 4, 0),
        (1, "A smaller text under the same id.", None, None, None),
        (
            2,
            f"Before it. {PASSAGE.upper().replace(' ', '  ')}After it.",
            "Before it. After it.",
            5,
            3,
        ),
        (
            3,
            "The ferry leaves at dawn. It calls at both islands! Then it sinks.",
            ...,
            3,
            0,
        ),
        (4, "Yes. No. Maybe.", ..., 3, 0),
        (5, "Yes. No. Maybe.", ..., 3, 0),
        (
            6,
            f"{long_sentence} Between. {long_sentence}",
            f"{long_sentence} Between. ",
            3,
            1,
        ),
        (7, None, ..., 0, 0),
        (8, " \n", ..., 0, 0),
        (None, PASSAGE, ..., 3, 0),
    ]
    result_df = remove_repeated_spans(documents(spark, [case[:2] for case in cases]))
    expected = [
        (i, text if kept_text is ... else kept_text, n, n_removed)
        for i, text, kept_text, n, n_removed in cases
        if n is not None
    ]
    assert collect_row_counts(result_df) == Counter(expected)


def test_short_sentences_after_long_sentence_are_removed_with_duplicate_passage(spark):
    rng, rows, expected = random.Random(7), [], []
    for doc_id, sizes in [(10, (5, 60, 3)), (20, (5, 60, 3, 3)), (30, (60, 3, 3))]:
        passage = "".join(f"{prose(rng, size)}. " for size in sizes)
        count = len(sizes)
        prefix = f"{prose(rng, 4)}. "
        suffix = f"{prose(rng, 4)}."
        rows += [
            (doc_id, passage),
            (doc_id + 1, passage),
            (doc_id + 2, prefix + passage + suffix),
        ]
        expected += [
            (doc_id, passage, count, 0),
            (doc_id + 1, "", count, count),
            (doc_id + 2, prefix + suffix, count + 2, count),
        ]
    assert collect_row_counts(remove_repeated_spans(documents(spark, rows))) == Counter(
        expected
    )


def test_sentence_dedup_matches_brute_force(spark):
    rng = random.Random(6)
    pool = [prose(rng, size) + "." for size in (1, 1, 2, 4, 6, 9, 20, 45)]
    corpus = (
        [rng.choices(pool, k=rng.randint(1, 12)) for _ in range(150)]
        + [pool] * 80
        + [rng.choices(pool, k=5000)]
    )
    rng.shuffle(corpus)

    seen, expected = set(), []
    for doc_id, sentences in enumerate(corpus):
        removed = set()
        for start in range(len(sentences)):
            spans = set()
            for min_sentences, min_chars in [(3, 60), (1, 200)]:
                for stop in range(start + min_sentences, len(sentences) + 1):
                    if sum(map(len, sentences[start:stop])) >= min_chars:
                        spans.add(tuple(sentences[start:stop]))
                        break
            for span in spans & seen:
                removed.update(range(start, start + len(span)))
            seen |= spans
        kept_text = "".join(
            f"{sentence} " for i, sentence in enumerate(sentences) if i not in removed
        )
        expected.append((doc_id, kept_text, len(sentences), len(removed)))

    rows = [
        (doc_id, " ".join(sentences) + " ") for doc_id, sentences in enumerate(corpus)
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_row_counts(
            remove_repeated_spans(documents(spark, rows))
        ) == Counter(expected)
