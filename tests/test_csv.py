import csv
import gzip
import io
import os
import tempfile

from civicframe.sources.csv import csv_folder_to_parquet, land_export, read_export_csv, write_export_csv

COLUMNS = ["SG_UE", "NM_UE", "DS_BEM_CANDIDATO", "VR_BEM_CANDIDATO"]
# Made-up rows for the test: accents, delimiters and quotes inside values,
# a line break inside a quoted value, empty text and a missing value.
ROWS = [
    ["01234", "SÃO JOÃO", "CASA; TÉRREA", "1,50"],
    ["00007", "AÇAÍ DO NORTE", 'SALA "A" 2º ANDAR', ""],
    ["10000", "VILA", "LINHA 1\nLINHA 2", None],
    ["00000", "", "ÇÃº", "0,00"],
]


def _write_gzip_latin1(folder, name, rows):
    buf = io.StringIO()
    w = csv.writer(buf, delimiter=";", quotechar='"', doublequote=True, lineterminator="\n")
    w.writerow(COLUMNS)
    for r in rows:
        w.writerow(["" if v is None else v for v in r])
    with gzip.open(os.path.join(folder, name), "wb") as f:
        f.write(buf.getvalue().encode("latin-1"))


def test_read_export_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="civicframe-csv-")
    _write_gzip_latin1(folder, "a.csv.gz", ROWS[:2])
    _write_gzip_latin1(folder, "b.csv.gz", ROWS[2:])
    got = sorted(tuple(r) for r in read_export_csv(spark, folder, COLUMNS).collect())
    expected = sorted(tuple(None if v == "" else v for v in r) for r in ROWS)
    assert got == expected


def test_land_export_overwrites(spark):
    folder = tempfile.mkdtemp(prefix="civicframe-csv-")
    _write_gzip_latin1(folder, "a.csv.gz", ROWS)
    dest = os.path.join(tempfile.mkdtemp(prefix="civicframe-land-"), "table")
    first = land_export(spark, folder, dest, COLUMNS).count()
    second = land_export(spark, folder, dest, COLUMNS).count()
    assert first == second == len(ROWS)


def test_write_then_read_is_exact(spark):
    df = spark.createDataFrame([tuple(r) for r in ROWS], ",".join(f"{c} string" for c in COLUMNS))
    path = os.path.join(tempfile.mkdtemp(prefix="civicframe-csvw-"), "out")
    write_export_csv(df.repartition(2), path)
    got = sorted(tuple(r) for r in read_export_csv(spark, path, COLUMNS).collect())
    expected = sorted(tuple(None if v == "" else v for v in r) for r in ROWS)
    assert got == expected


def test_csv_folder_to_parquet(spark):
    folder = tempfile.mkdtemp(prefix="civicframe-csvp-")
    with open(os.path.join(folder, "x.csv"), "w", encoding="utf-8") as f:
        f.write("a,b\n1,x\n2,\n")
    out = os.path.join(tempfile.mkdtemp(prefix="civicframe-pq-"), "t")
    rows = sorted(tuple(r) for r in csv_folder_to_parquet(spark, folder, out).collect())
    assert rows == [("1", "x"), ("2", None)]


def test_export_tables_one_folder_each(spark):
    from civicframe.sources.export import export_tables

    root = tempfile.mkdtemp(prefix="civicframe-export-")
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([(3,)], "k int")
    paths = export_tables({"full": a, "test": b}, root)
    assert sorted(paths) == ["full", "test"]
    assert spark.read.parquet(paths["full"]).count() == 2
    export_tables({"full": b}, root)
    assert spark.read.parquet(paths["full"]).count() == 1


def test_outer_white_space_survives_a_round_trip(spark, tmp_path):
    table = spark.createDataFrame([(" 1", "  "), ("a ", "b")], "a string, b string")
    path = write_export_csv(table, f"{tmp_path}/out")
    assert sorted(map(tuple, read_export_csv(spark, path, None).collect())) == [(" 1", "  "), ("a ", "b")]
