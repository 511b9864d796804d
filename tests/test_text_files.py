import io
import zipfile
from quarry.sources import text_files as T

ODD = ["", "NaN", " lead", 'a "quoted", b', "two\nlines", "\r", "back\\slash", "é😀", "::"]


def test_separator_of_two_characters(spark, tmp_path):
    (tmp_path / "ratings.dat").write_text("1::7::4::100\n2::8::3.5::200\n")
    got = T.read_delimited(spark, str(tmp_path / "ratings.dat"), "user_id long, item_id long, rating double, epoch_s long", "::")
    assert [tuple(r) for r in got.orderBy("user_id").collect()] == [(1, 7, 4.0, 100), (2, 8, 3.5, 200)]


def test_zipped_csv_keeps_nulls_and_texts(spark, tmp_path):
    for year, lines in {1: 'a,n\n"",1\n,\n"x, ""y""\n",3\n', 2: "a,n\n"}.items():
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as archive:
            archive.writestr("T.csv", lines)
        (tmp_path / f"{year}.zip").write_bytes(out.getvalue())
    got = T.read_zipped_csv(spark, f"{tmp_path}/*.zip", "T.csv", "n int, a string").collect()
    assert [tuple(r) for r in got] == [(1, ""), (None, None), (3, 'x, "y"\n')]


def test_records_pass_through_csv(spark, tmp_path):
    rows = [(text, text, str(i) if i else "NaN") for i, text in enumerate(ODD)]
    records = spark.createDataFrame(rows, "name string, note string, pay string")
    got = T.typed_through_csv(records, f"{tmp_path}/csv", "name string, note string, pay double", keep=("name",))
    assert {tuple(r) for r in got.collect()} == {
        (text, None if text == "NaN" else text, float(i) if i else None) for i, text in enumerate(ODD)}


def test_rows_spread_over_folders_keep_their_order(spark, tmp_path):
    """Every row is dealt once, written to two folders, and stays in order over the names of the files."""
    from quarry.sources.text_files import write_ordered
    rows = spark.range(1000).selectExpr("(id * 37) % 1000 as n")
    write_ordered(rows, str(tmp_path / "out"), ["n"], partition_by=["half"],
                  spread=lambda dealt: dealt.selectExpr("n", "explode(array(1, 2)) as half"))
    for half in (1, 2):
        files = sorted((tmp_path / "out" / f"half={half}").glob("part-*"))
        assert [int(line) for f in files for line in f.read_text().split()] == list(range(1000))
