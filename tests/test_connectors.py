import json
import os

from pyspark.sql import functions as F

from martworks.sources import http, jdbc, xlsx
from martworks.sources.files import read_csv, read_raw_lines, write_csv


def test_jdbc_round_trip_on_embedded_database(spark):
    url = "jdbc:derby:memory:martworks_test;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    df = spark.range(1, 101).select(F.col("id").cast("int").alias("ID"), (F.col("id") * 2).cast("int").alias("V"))
    jdbc.write_jdbc(df, url, "T1", props)
    back = jdbc.read_jdbc(spark, url, "T1", partition_col="ID", lower=1, upper=100, partitions=4, properties=props)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(tuple(r) for r in back.collect()) == [(i, 2 * i) for i in range(1, 101)]


def test_csv_round_trip_keeps_spaces_case_and_micros(spark, tmp_path):
    import datetime as dt

    df = spark.createDataFrame([("a", " Lower ", 1, dt.datetime(2024, 1, 1, 0, 0, 0, 123456)),
                                ("b", None, None, dt.datetime(2024, 1, 2))],
                               "k string, country string, n bigint, ts timestamp_ntz")
    path = "file://" + str(tmp_path / "csv")
    write_csv(df, path)
    back = read_csv(spark, path, "k string, country string, n bigint, ts timestamp_ntz")
    assert sorted(back.collect()) == sorted(df.collect())


def test_fetch_by_key_reports_errors_per_key(spark, tmp_path):
    folder = tmp_path / "api"
    folder.mkdir()
    (folder / "1.json").write_text(json.dumps({"id": 1}))
    keys = spark.createDataFrame([("1",), ("2",)], "key string")
    got = {r.key: r for r in http.fetch_by_key(keys, "file://" + str(folder) + "/{key}.json").collect()}
    assert got["1"].status == 200 and json.loads(got["1"].body) == {"id": 1}
    assert got["2"].body is None and got["2"].error


def test_rest_pages_reads_every_item_once(spark, tmp_path):
    folder = tmp_path / "pages"
    folder.mkdir()
    items = [{"id": i} for i in range(123)]
    for off in range(0, 400, 50):
        (folder / f"p_{off}.json").write_text(json.dumps(items[off:off + 50]))
    df = http.read_rest_pages(spark, "file://" + str(folder) + "/p_{offset}.json", 50, 3)
    assert sorted(int(r.object_id) for r in df.collect()) == list(range(123))


def test_workbook_and_raw_lines(spark, tmp_path):
    from zipfile import ZipFile

    book = tmp_path / "b.xlsx"
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1"><v>5</v></c></row>'
             '<row r="2"><c r="A2" t="inlineStr"><is><t> x </t></is></c></row></sheetData></worksheet>')
    with ZipFile(book, "w") as z:
        z.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                   '<sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/'
                   '2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   '<si><t>  [PN1] a, b </t></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    rows = xlsx.read_xlsx(spark, str(tmp_path)).orderBy("row_no").collect()
    assert [(r.label, r.quantity) for r in rows] == [("[PN1] a, b", "5"), ("x", None)]
    (tmp_path / "t.txt").write_text("line one\n[PN] x,2\n")
    lines = read_raw_lines(spark, str(tmp_path / "t.txt"), "2024-01-01 00:00:00").collect()
    assert [r.data for r in lines] == ["line one", "[PN] x,2"] and os.path.basename(lines[0].source_file) == "t.txt"
