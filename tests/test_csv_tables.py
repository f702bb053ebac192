"""CSV text gives back every value, whatever characters it holds."""

import datetime as dt

from mercato.sources.csv_tables import import_damaged_csv, import_listings, write_csv_table, write_lines
from mercato.sources.schemas import LISTINGS

# made-up titles that break careless CSV code
TITLES = [
    None, "", " ", "a,b", '"', '""', 'say "hi", twice', "back\\slash", '\\"', "end\\", "line\nbreak", "cr\rlf\r\n.", "\ttab ",
    "　wide　", "null", "#note", "x" * 20_000, "'", "\r", "\n", '",', "é☃𝄞",
]


def test_listings_survive_the_round_trip(spark, scratch):
    at = dt.datetime(2023, 5, 6, 7, 8, 9)
    rows = [(i, 2**53 + i, 3, None, None, 4, 0.1 + i / 3, 0, at, None if i % 2 else at, t) for i, t in enumerate(TITLES)]
    df = spark.createDataFrame(rows, LISTINGS)
    write_csv_table(df.repartition(3), f"{scratch}/export")
    got = import_listings(spark, f"{scratch}/export", f"{scratch}/out", at)
    assert sorted(map(tuple, got.collect())) == rows
    # a later snapshot lies beside the first
    import_listings(spark, f"{scratch}/export", f"{scratch}/out", at + dt.timedelta(days=1))
    assert spark.read.parquet(f"{scratch}/out").groupBy("snapshot").count().count() == 2


def test_times_are_cut_to_the_second(spark, scratch):
    at = dt.datetime(2023, 5, 6, 7, 8, 9, 999_999)
    write_csv_table(spark.createDataFrame([(1, 1, 1, 1, 1, 1, 1.0, 1, at, None, "t")], LISTINGS), f"{scratch}/export")
    got = import_listings(spark, f"{scratch}/export", f"{scratch}/out", at).first()
    assert (got.created_at, got.modified_at) == (at.replace(microsecond=0), None)


def test_unknown_types_are_found_and_damaged_lines_set_aside(spark, scratch):
    # made-up lines, some of them broken on purpose
    sound = [f'{i},{i * 300},{i / 4},2024-01-02 03:04:0{i % 10},"a, ""b"" {i}",' for i in range(20)]
    damaged = {"1,2,3": "too few fields", "": None, '1,2,3,2024-01-02 03:04:05,"x,y"': "too few fields", "1,2,3,,t,,": "too many fields",
               "7,y,1.5,,t,": "bad value", "7,1,1.5,yesterday,t,": "bad value"}
    lines = [*sound, *damaged, ",,,,,"]
    write_lines(spark.createDataFrame([(line,) for line in lines], "line string").repartition(3), "id,n,x,at,text,none", f"{scratch}/in")
    rows, broken = import_damaged_csv(spark, f"{scratch}/in", f"{scratch}/out")
    assert dict(rows.dtypes) == {"id": "tinyint", "n": "smallint", "x": "double", "at": "timestamp_ntz", "text": "string", "none": "string"}
    found = {r.id: r for r in rows.collect()}
    assert len(found) == 21 and set(found[None]) == {None}
    assert tuple(found[7]) == (7, 2100, 1.75, dt.datetime(2024, 1, 2, 3, 4, 7), 'a, "b" 7', None)
    assert {r.raw_line: r.reason for r in broken.collect()} == {k: v for k, v in damaged.items() if k}
    assert broken.count() == 5
