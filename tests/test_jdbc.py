from tickforge.operators.ranges import merge_ranges
from tickforge.sources.jdbc import slice_predicates


def test_overlapping_ranges_merge_into_disjoint_ones(spark):
    ranges = spark.createDataFrame([(5, 9), (0, 3), (3, 4), (8, 12), (20, 21), (7, 7), (8, 12)], "start_ms long, end_ms long")
    assert sorted(map(tuple, merge_ranges(ranges).collect())) == [(0, 4), (5, 12), (20, 21)]


def test_slices_are_disjoint_and_cover_the_ranges():
    merged = [(0, 100), (200, 230)]
    preds = slice_predicates(merged, 4)
    bounds = []
    for p in " OR ".join(preds).split(" OR "):
        lo = int(p.split(">= ")[1].split(" AND")[0])
        hi = int(p.split("< ")[1].rstrip(")"))
        bounds.append((lo, hi))
    covered = sorted(bounds)
    assert all(a[1] <= b[0] for a, b in zip(covered, covered[1:]))
    assert sum(hi - lo for lo, hi in covered) == 130
    assert {lo for lo, _ in covered} >= {0, 200}


def test_many_ranges_share_the_asked_number_of_slices():
    assert len(slice_predicates([(10 * i, 10 * i + 5) for i in range(5000)], 8)) == 8
