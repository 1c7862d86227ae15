"""Loaders on small files built by the tests, odd rows included."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from corvid.sources import datasets
from tests.pngutil import png


def _folder() -> str:
    return tempfile.mkdtemp(prefix="corvid-src-")


def _write(folder: str, name: str, data: bytes) -> str:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_game_sales_csv_binds_by_position_and_keeps_text(spark):
    folder = _folder()
    body = (
        "Title|Pub|Dev|Date|Platform|Total|NA\n"
        "Émile's Quest|Acme |Dev A|2010-05-01|PC|1.5|0.25\n"
        "Blank NA|Acme||2011-01-02|PS4|2.0|\n"
        "No Date||Dev B||X360||0.1\n"
    )
    _write(folder, "part-0.csv", body.encode("utf-8"))
    rows = datasets.load_game_sales_csv(spark, folder).orderBy("title").collect()
    assert [tuple(r) for r in rows] == [
        ("Blank NA", "Acme", None, dt.date(2011, 1, 2), "PS4", 2.0, None),
        ("No Date", None, "Dev B", None, "X360", None, 0.1),
        ("Émile's Quest", "Acme ", "Dev A", dt.date(2010, 5, 1), "PC", 1.5, 0.25),
    ]


def test_retail_csv_infers_types(spark):
    folder = _folder()
    body = (
        "orderId;orderDate;city;productPrice;productCount;shipDate\n"
        "A-1;2021-01-01;Oslo ;2.5;3;2021-01-05\n"
        "A-2;2021-01-02;;1.0;-1;\n"
    )
    _write(folder, "sales.csv", body.encode("utf-8"))
    df = datasets.load_retail_sales_csv(spark, folder)
    assert dict(df.dtypes) == {
        "orderId": "string", "orderDate": "date", "city": "string",
        "productPrice": "double", "productCount": "int", "shipDate": "date",
    }
    rows = sorted(tuple(r) for r in df.collect())
    assert rows[0] == ("A-1", dt.date(2021, 1, 1), "Oslo ", 2.5, 3, dt.date(2021, 1, 5))
    assert rows[1] == ("A-2", dt.date(2021, 1, 2), None, 1.0, -1, None)



def test_retail_csv_keeps_one_late_decimal_among_integers(spark):
    folder = _folder()
    lines = [f"A-{i};{'2.5' if i == 1990 else i}" for i in range(2000)]
    _write(folder, "sales.csv", ("orderId;productPrice\n" + "\n".join(lines) + "\n").encode("utf-8"))
    df = datasets.load_retail_sales_csv(spark, folder)
    assert dict(df.dtypes)["productPrice"] == "double"
    assert df.where("productPrice = 2.5").count() == 1 and df.where("productPrice is null").count() == 0


def test_weather_csv_keeps_each_country_day_once(spark):
    folder = _folder()
    body = (
        "country;date;temperature_avg;temperature_min;temperature_max;precipitation;snow_depth\n"
        "Nord;2017-01-01;-5.0;-8.0;-2.0;;12.0\n"
        "Nord;2017-01-01;-5.0;-8.0;-2.0;;12.0\n"
        "Nord;2017-01-02;-4.0;-6.0;-1.0;0.5;\n"
    )
    _write(folder, "w.csv", body.encode("utf-8"))
    df = datasets.load_weather_csv(spark, folder)
    assert df.count() == 2
    assert dict(df.dtypes)["date"] == "date"


def test_metadata_jsonl_fills_missing_fields(spark):
    folder = _folder()
    body = (
        '{"hexcode":"1F600","annotation":"grinning face","order":1,"tags":["face","grin"]}\n'
        '{"hexcode":"1f601","annotation":"äpple","group":"food","subgroup":"fruit","order":2}\n'
    )
    _write(folder, "m.jsonl", body.encode("utf-8"))
    df = datasets.load_image_metadata_jsonl(spark, folder)
    assert df.columns == ["hexcode", "annotation", "group", "subgroup", "order", "tags"]
    assert dict(df.dtypes)["order"] == "bigint"
    rows = {r.hexcode: tuple(r) for r in df.collect()}
    assert rows["1F600"] == ("1F600", "grinning face", None, None, 1, ["face", "grin"])
    assert rows["1f601"] == ("1f601", "äpple", "food", "fruit", 2, None)


def test_text_folder_keeps_blank_lines_and_splits_all_line_ends(spark):
    folder = _folder()
    _write(folder, "a/one.txt", "== Title ==\n\n  \nline\r\nlast\rend\n".encode("utf-8"))
    _write(folder, "b/two.txt", "ß ł\n".encode("utf-8"))
    df = datasets.load_text_folder(spark, folder)
    got = sorted((r.path.rsplit("/", 1)[-1], r.value) for r in df.collect())
    assert got == sorted(
        [("one.txt", "== Title =="), ("one.txt", ""), ("one.txt", "  "), ("one.txt", "line"),
         ("one.txt", "last"), ("one.txt", "end"), ("two.txt", "ß ł")]
    )


def test_png_folder_decodes_rgba_rgb_grey_and_drops_corrupt_files(spark):
    folder = _folder()
    # RGBA pixels (red, half-transparent green) are stored back as B, G, R, A.
    _write(folder, "1F600.png", png(2, 1, 6, [bytes([255, 0, 0, 255, 0, 255, 0, 127])]))
    _write(folder, "RGB.png", png(1, 1, 2, [bytes([1, 2, 3])]))
    _write(folder, "GREY.png", png(2, 1, 0, [bytes([9, 200])]))
    # Made-up broken files with image names.
    _write(folder, "BROKEN.png", b"not an image at all")
    _write(folder, "EMPTY.png", b"")
    df = datasets.load_png_folder(spark, folder)
    rows = {r.origin.rsplit("/", 1)[-1]: r for r in df.collect()}
    assert set(rows) == {"1F600.png", "RGB.png", "GREY.png"}
    rgba = rows["1F600.png"]
    assert (rgba.height, rgba.width, rgba.nChannels, rgba.mode) == (1, 2, 4, 24)
    assert bytes(rgba.data) == bytes([0, 0, 255, 255, 0, 255, 0, 127])
    assert (rows["RGB.png"].nChannels, bytes(rows["RGB.png"].data)) == (3, bytes([3, 2, 1]))
    assert (rows["GREY.png"].nChannels, bytes(rows["GREY.png"].data)) == (1, bytes([9, 200]))
