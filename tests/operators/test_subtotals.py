import random
from collections import defaultdict
from statistics import fmean, median

from tablecraft.operators.subtotals import describe_with_subtotals
from tests.support import NAN, assert_rows

SCHEMA = "kind string, `day no.` int, value double"


def test_subtotals_match_python_reference(table, many_slices):
    rng, groups = random.Random(41), defaultdict(list)
    kinds = ["a", "a", "A", "", None]
    rows = [
        (rng.choice(kinds), rng.randrange(3), rng.randrange(9) / 2) for _ in range(99)
    ]
    for kind, day, value in rows:
        for grouping_id, key in enumerate(
            [(kind, day), (kind, None), (None, day), (None, None)]
        ):
            groups[(*key, grouping_id)].append(value)
    summary_df = describe_with_subtotals(
        table([*rows, ("b", 1, None), ("a", 1, NAN)], SCHEMA),
        ["kind", "day no."],
        "value",
    )
    expected = [
        (*key, len(v), fmean(v), median(v), max(v)) for key, v in groups.items()
    ]
    assert_rows(summary_df, expected)


def test_empty_input_has_no_grand_total(table):
    assert describe_with_subtotals(table([], SCHEMA), ["kind"], "value").isEmpty()
