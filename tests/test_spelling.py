"""Tests for fuzzy matching of place names, using synthetic labels and typos."""

import random
from collections import Counter

from tests.feeds import make_report

ALPHABET = "abcé😀"
RESULT_COLUMNS = "lookup_id label edits n_nearest"


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def matches(ask, labels, names):
    reports = [make_report("2021-03-01", 1, province_state=label) for label in labels]
    lookups = [
        {"lookup_id": lookup_id, "place_name": name}
        for lookup_id, name in enumerate(names)
    ]
    return ask("match_typed_places", RESULT_COLUMNS, reports, dashboard_lookups=lookups)


def test_fuzzy_match_handles_normalisation_ties_and_unmatched_names(ask):
    labels = ["North", "Forth", "forth ", "Worth", None, " "]
    names = [
        " NORTH ",
        "orth",
        "nrth",
        "avaln",
        "avelin",
        "evelin",
        "",
        None,
        "\tnorth",
    ]
    assert matches(ask, labels, names) == [
        (0, "north", 0, 1),
        (1, "forth", 1, 3),
        (2, "north", 1, 1),
        (3, "avalon", 1, 1),
        (4, "avalon", 2, 1),
        *((lookup_id, None, None, 0) for lookup_id in (5, 6, 7)),
        (8, "north", 1, 1),
    ]


def test_fuzzy_match_equals_brute_force_across_label_lengths(ask, no_broadcasts):
    rng = random.Random(2)

    def add_typos(text):
        for _ in range(rng.randint(1, 3)):
            position = rng.choice([0, len(text), rng.randint(0, len(text))])
            inserted = rng.choice(["", "", *ALPHABET])
            text = text[:position] + inserted + text[position + rng.randint(0, 1) :]
        return text

    lengths = [1, 2, 2, 3, 4, 4, 9, *range(29, 38), 120]
    labels = ["".join(rng.choices(ALPHABET, k=length)) for length in lengths]
    labels += [add_typos(label) or label for label in labels] + labels[::3]
    names = [add_typos(label) for label in labels * 4]
    expected = []
    for lookup_id, name in enumerate(names):
        candidates = sorted(
            (edit_distance(name, label), -count, label)
            for label, count in Counter(labels).items()
        )
        min_distance, _, label = candidates[0]
        best_match = (
            label,
            min_distance,
            sum(candidate[0] == min_distance for candidate in candidates),
        )
        expected.append(
            (
                lookup_id,
                *(best_match if name and min_distance <= 2 else (None, None, 0)),
            )
        )
    assert matches(ask, labels, names) == expected
