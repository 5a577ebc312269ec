"""Stages of the corpus pipeline decide on rows, whatever their ids. All texts are made up."""

from __future__ import annotations

import corpus_pipeline as P
from texts import sentences

PROSE = [" ".join(sentences(s, 60)).replace("w", "word ").translate(str.maketrans("0123456789", "abcdefghij")) for s in range(80)]
JUNK = ["#$ || @@ %% " * (20 + s) for s in range(20)]


def rows_of(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)


def kept(df):
    return sorted(map(tuple, df.collect()), key=str)


def write_benchmark(spark, folder, items):
    spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_junk_goes_alone_where_ids_repeat_or_are_null(spark):
    good = [(i % 5 or None, t) for i, t in enumerate(PROSE)]
    junk = [(i % 5 or None, t) for i, t in enumerate(JUNK)]
    assert kept(P.drop_junk(spark, rows_of(spark, good + junk), "")) == sorted(good, key=str)


def test_one_row_stays_of_copies_with_equal_or_null_ids(spark):
    rows = [(1, PROSE[0]), (1, PROSE[0]), (1, PROSE[1]), (None, PROSE[2]), (None, PROSE[2]), (7, PROSE[3]), (3, PROSE[3])]
    assert kept(P.drop_near_duplicates(spark, rows_of(spark, rows), "")) == sorted(
        [(1, PROSE[0]), (1, PROSE[1]), (None, PROSE[2]), (3, PROSE[3])], key=str)


def test_contaminated_rows_go_alone_where_ids_repeat_or_are_null(spark, tmp_path):
    root = write_benchmark(spark, tmp_path, [PROSE[0]])
    rows = [(1, PROSE[0]), (1, PROSE[1]), (None, PROSE[0] + " end"), (None, PROSE[2])]
    assert kept(P.drop_contaminated(spark, rows_of(spark, rows), root)) == sorted([rows[1], rows[3]], key=str)


def test_a_short_benchmark_item_only_drops_its_own_text(spark, tmp_path):
    a = PROSE[0].split()
    root = write_benchmark(spark, tmp_path, ["yes", "New York", " ".join(a[:9]), " ".join(a[20:40]), "", None])
    clean = ["she said yes", "yes yes", "from New York, yes, " * 5, " ".join(a[:15]), " ".join(a[20:29]), "", None]
    gone = ["Yes!", "new york", " ".join(a[:9]), "so " + " ".join(a[25:35])]
    found = P.drop_contaminated(spark, rows_of(spark, list(enumerate(clean + gone))), root)
    assert kept(found) == sorted(enumerate(clean), key=str)


def test_stages_keep_columns_named_like_their_own(spark, tmp_path):
    root = write_benchmark(spark, tmp_path, [PROSE[0]])
    names = ("lines_removed", "of_id", "of_version", "version", "key", "row", "id")
    docs = spark.createDataFrame([(i, t, *range(7)) for i, t in enumerate(PROSE + JUNK)],
                                 "doc_id bigint, text string, " + ", ".join(f"{c} int" for c in names)).repartition(3)
    for name, stage in P.STAGES[:-1]:
        found = stage(spark, docs, root)
        assert found.columns == docs.columns, name
        assert {tuple(r[c] for c in names) for r in found.collect()} == {tuple(range(7))}, name


def test_repeated_lines_leave_the_other_columns(spark):
    shared = "\n".join(PROSE[:3])
    rows = [(1, shared, 7), (2, "own\n" + shared, 8), (3, shared, 9), (4, "", 0), (None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars int")
    found = sorted(map(tuple, P.drop_repeated_lines(spark, docs, "").collect()), key=str)
    assert found == sorted([(1, shared, 7), (2, "own", 3), (4, "", 0), (None, None, 0)], key=str)


def test_packing_places_every_row(spark):
    rows = [(1, PROSE[0] * 30), (1, PROSE[1]), (None, PROSE[2]), (3, ""), (4, None)]
    pieces = P.pack(spark, rows_of(spark, rows), "").collect()
    used = {}
    for r in pieces:
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert sum(r["length"] for r in pieces if r["start"] == 0) > 0 and sum(1 for r in pieces if r["start"] == 0) == len(rows)
