import random

import pytest

from holdback.llm import decontamination, queries
from holdback.llm.decontamination import (
    ContaminationRule,
    drop_contaminated_documents,
    find_contamination,
    with_template,
)
from holdback.sources.small import create_small_df
from tests.llm.support import (
    make_corpus_df,
    data_dir,
    read_fixture_rows,
    to_sorted_tuples,
    make_edge_case_rows,
    prose,
)
from tests.support import configured, get_physical_plan

# The questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to the market and meets {1} there. On the way home {2} walks another {4} {6} along the river. "
    "How many {5} did {0} walk that day?"
)
WALK_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bob", "Alice", "3", "3", "miles", "miles"
)
SERIES_QUESTION = "Continue: 1, 1, 2, 3, 5, 8, 13, 21, 34, 55"
BENCHMARK_ITEMS = [
    (1, WALK_QUESTION),
    (1, WALK_QUESTION),
    (2, SERIES_QUESTION),
    (3, None),
    (4, ""),
    (5, "one"),
    (None, prose(77, 20)),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_small_df(
        spark,
        [(*item, "extra") for item in items],
        "item_id bigint, text string, words string",
    )


def test_template_replaces_numbers_names_and_units_with_placeholders(spark):
    text = ' "Émile" paid $1,200.50,\nfor TWO  kg of A-grade tea (3. lot).'
    [row] = with_template(make_corpus_df(spark, [(1, text)])).collect()
    assert " ".join(row.words) == "émile paid 1,200.50 for two kg of a grade tea 3 lot"
    assert (
        " ".join(row.template)
        == "<name> paid <number> for <number> <unit> of a grade tea <number> lot"
    )


@pytest.mark.parametrize("max_broadcast_bytes", ["67108864", "1"])
def test_detects_copies_and_consistent_rewrites(spark, max_broadcast_bytes):
    passages = {
        1: WALK_QUESTION,
        2: WALK_QUESTION.upper().replace(" ", " | \n"),
        3: WALK_QUESTION.lower().replace(".", ""),
        4: QUESTION_TEMPLATE.format(
            "Priya", "Chen", "Priya", "twelve", "7.5", "km", "km"
        ),
        5: WALK_QUESTION[: len(WALK_QUESTION) * 2 // 3],
        6: SERIES_QUESTION,
        7: QUESTION_TEMPLATE.format("Priya", "Chen", "Omar", "12", "7", "km", "km"),
        8: QUESTION_TEMPLATE.format("Priya", "Priya", "Priya", "12", "7", "km", "km"),
        9: QUESTION_TEMPLATE.format("Priya", "Chen", "Priya", "12", "7", "km", "hours"),
        10: "Scores: 4, 4, 9, 1, 7, 8, 10, 22, 31, 50",
        11: "they went to the market and meets nobody",
    }
    docs_df = make_corpus_df(
        spark,
        [(i, f"{prose(i)} {text} {prose(50 + i)}") for i, text in passages.items()],
    )
    with configured(spark, {"spark.holdback.maxBroadcastBytes": max_broadcast_bytes}):
        matches = {
            row.doc_id: row
            for row in find_contamination(docs_df, make_benchmark_df(spark)).collect()
        }
    assert {
        doc_id: (row.item_id, row.coverage == 1, row.changed_slots)
        for doc_id, row in matches.items()
    } == {
        1: (1, True, 0),
        2: (1, True, 0),
        3: (1, True, 0),
        4: (1, True, 9),
        5: (1, False, 0),
        6: (2, True, 0),
    }


def test_detects_rewrites_of_slot_heavy_questions(spark):
    # The questions and their copies are synthetic test data.
    race_template = "{} ran {} {} in {} minutes. {} ran {} {} in {} minutes."
    original = race_template.format("Tom", 5, "miles", 40, "Sam", 3, "miles", 30)
    rewritten = race_template.format("Ida", 8, "km", 55, "Lee", 2, "km", 25)
    prefix = "find the mean of the values"
    items = [
        (1, f"{original} Who ran faster?"),
        (2, original),
        (3, f"{prefix} 1 2 3 4 5 6 7 8 9 10"),
    ]
    passages = {
        1: race_template.format("Tom", 8, "miles", 55, "Sam", "two", "miles", 25)
        + " Who ran faster?",
        2: f"{rewritten} Who ran faster?",
        3: race_template.format("Ida", 8, "km", 55, "Ida", 2, "yards", 25)
        + " Who ran faster?",
        4: f"{prefix} 11 12 13 14 15 16 17 18 19 20",
        5: f"{prefix} {prose(9)} 11 12 13 14 15 16 17 18 19 20",
        6: "Lee ran 2 km in 25 minutes. Who ran faster?",
        7: items[0][1],
        8: "Ida ran 8 miles in 55 minutes.",
        9: "Ida ran 8 km in 55 minutes and Lee ran 2 km in 25 minutes. Who ran faster?",
    }
    docs_df = make_corpus_df(
        spark,
        [(i, f"{prose(i)} {text} {prose(50 + i)}") for i, text in passages.items()],
    )
    benchmark_df = make_benchmark_df(spark, items)
    expected = [
        (1, 1, 17, 1.0, 4),
        (1, 2, 14, 1.0, 4),
        (2, 1, 17, 1.0, 8),
        (4, 3, 16, 1.0, 10),
    ]
    expected += [(7, 1, 17, 1.0, 0), (7, 2, 14, 1.0, 0), (9, 1, 17, 1.0, 8)]
    assert (
        to_sorted_tuples(find_contamination(docs_df, benchmark_df).collect())
        == expected
    )
    assert sorted(
        row.doc_id
        for row in drop_contaminated_documents(docs_df, benchmark_df).collect()
    ) == [3, 5, 6, 8]


def test_common_phrase_match_makes_slot_heavy_windows_count(spark):
    # The questions and the copy are synthetic test data.
    common_phrase = "say which of them is the faster one"
    items = [
        (
            0,
            f"Tom ran 5 miles in 40 minutes. Sam ran 3 miles in 30 minutes. {common_phrase}",
        )
    ]
    items += [
        (item_id, f"{common_phrase} {prose(item_id, 20)}") for item_id in range(1, 5)
    ]
    rewritten = f"Ida ran 8 km in 55 minutes. Lee ran 2 km in 25 minutes. now then please {common_phrase}"
    matches_df = find_contamination(
        make_corpus_df(spark, [(1, rewritten), (2, common_phrase)]),
        make_benchmark_df(spark, items),
    )
    assert [row[:3] for row in matches_df.collect()] == [(1, 0, 22)]


def test_unit_spellings_normalize_to_same_value(spark):
    # The question and its copies are synthetic test data.
    question = "Dan has {}. He bought a candy bar for {}. How much money is left?"
    amounts = {
        1: ("7 dollars", "2 dollars"),
        2: ("7 euros", "2 euros"),
        3: ("7 feet", "1 foot"),
        4: ("7 kilometres", "2 km"),
        5: ("7 euros", "2 cents"),
    }
    docs_df = make_corpus_df(
        spark,
        [(i, f"{prose(i)} {question.format(*pair)}") for i, pair in amounts.items()],
    )
    benchmark_df = make_benchmark_df(
        spark, [(1, question.format("3 dollars", "1 dollar"))]
    )
    expected = [
        (1, 1, 17, 1.0, 3),
        (2, 1, 17, 1.0, 4),
        (3, 1, 17, 1.0, 3),
        (4, 1, 17, 1.0, 4),
    ]
    assert (
        to_sorted_tuples(find_contamination(docs_df, benchmark_df).collect())
        == expected
    )
    assert [
        row.doc_id
        for row in drop_contaminated_documents(docs_df, benchmark_df).collect()
    ] == [5]


def test_drops_only_contaminated_rows_when_ids_are_shared(spark):
    contaminated_rows = [
        (21, WALK_QUESTION),
        (None, prose(77, 20)),
        (60, f"{prose(8, 30_000)} {WALK_QUESTION}"),
        (61, SERIES_QUESTION),
        (61, SERIES_QUESTION),
    ]
    docs_df = make_corpus_df(spark, [*make_edge_case_rows(), *contaminated_rows])
    assert to_sorted_tuples(
        drop_contaminated_documents(docs_df, make_benchmark_df(spark)).collect()
    ) == to_sorted_tuples(make_corpus_df(spark, make_edge_case_rows()).collect())
    matches_df = find_contamination(docs_df, make_benchmark_df(spark))
    assert to_sorted_tuples(
        row[:2] for row in matches_df.collect()
    ) == to_sorted_tuples([(21, 1), (None, None), (60, 1), (61, 2)])
    assert not any(
        name in get_physical_plan(matches_df) for name in ("Python", "Arrow")
    )


def matched_words(text, item, ngram_size):
    words, item_words = text.split(), item.split()
    ngrams = {
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    }
    starts = [
        i
        for i in range(len(item_words) - ngram_size + 1)
        if tuple(item_words[i : i + ngram_size]) in ngrams
    ]
    return len({start + offset for start in starts for offset in range(ngram_size)})


@pytest.mark.parametrize(
    "rule",
    [ContaminationRule(), ContaminationRule(window=3, min_words=20, min_share=0.6)],
)
def test_items_with_shared_phrases_match_brute_force(spark, rule):
    rng = random.Random(0)
    phrases = [prose(seed, rng.randint(3, 15)) for seed in range(30)]

    def generate_text(max_phrases):
        return " ".join(
            rng.choices(
                phrases,
                [1 / rank for rank in range(1, 31)],
                k=rng.randint(1, max_phrases),
            )
        )

    items = [(item_id, generate_text(4)) for item_id in [None, *range(60)]]
    docs = [(doc_id, generate_text(6)) for doc_id in [None, *range(80)]]
    expected = [
        (doc_id, item_id, n_matched)
        for doc_id, text in docs
        for item_id, item in items
        if (n_matched := matched_words(text, item, rule.window)) >= rule.min_words
        or n_matched / len(item.split()) >= rule.min_share
    ]
    matches_df = find_contamination(
        make_corpus_df(spark, docs), make_benchmark_df(spark, items), rule
    )
    assert expected and to_sorted_tuples(
        row[:3] for row in matches_df.collect()
    ) == to_sorted_tuples(expected)


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    common_phrase = "which of the following statements is most likely to be true"
    items = [
        (item_id, f"{common_phrase} q{item_id} {prose(item_id, 4)}")
        for item_id in range(200)
    ]
    docs = [(doc_id, f"{prose(doc_id, 20)} {common_phrase}") for doc_id in range(200)]
    hit_counts = []
    original_occurrences = decontamination._occurrences
    monkeypatch.setattr(
        decontamination,
        "_occurrences",
        lambda df: hit_counts.append(df.count()) or original_occurrences(df),
    )
    matches_df = find_contamination(
        make_corpus_df(spark, [*docs, (200, items[7][1])]),
        make_benchmark_df(spark, items),
    )
    assert [tuple(row) for row in matches_df.collect()] == [(200, 7, 16, 1.0, 0)]
    assert hit_counts == [11]


def test_empty_tables(spark):
    assert (
        drop_contaminated_documents(
            make_corpus_df(spark, [(1, WALK_QUESTION)]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        find_contamination(
            make_corpus_df(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )


def test_query_matches_substring_search(spark):
    docs = read_fixture_rows("documents", "sf0.01")
    items = read_fixture_rows("benchmark", "sf0.01")
    expected = [
        (d["doc_id"], i["item_id"])
        for d in docs
        for i in items
        if i["text"].lower() in d["text"].lower()
    ]
    assert sorted(
        row[:2] for row in queries.benchmark_leaks(spark, data_dir("sf0.01")).collect()
    ) == sorted(expected)
