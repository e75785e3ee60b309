"""File-based jobs on small landing folders built here, checked by brute force."""

from __future__ import annotations

import csv
import io
import json
import os
import tempfile
import xml.etree.ElementTree as ET
from collections import Counter

import numpy as np

from tabloom.plans import cars, text

# Made-up used-car files for the test, including odd rows: a quoted comma, XML
# escapes, empty and absent fields, a quoted JSON year, an unparsable year,
# title case and padded model names, and a missing model.
CSV_A = 'car_model,year_of_manufacture,price,fuel\nnimvor,2010,100.005,Petrol\n"bolt, classic",2018,200.015,\n Zecor ,20x1,300.125,Diesel\n,2001,5,CNG\n'
CSV_B = 'car_model,year_of_manufacture,price,fuel\nkasen,2012,1.115,Petrol\nnimvor,2011,9,Diesel\n'
JSON_A = ('{"car_model":"kasen","year_of_manufacture":"2015","price":7.5,"fuel":"Petrol"}\n'
          '{"car_model":"axze","price":3.14159}\n'
          '{"car_model":"Nimvor","year_of_manufacture":2003,"price":"abc","fuel":""}\n')
XML_A = ('<?xml version="1.0" encoding="UTF-8" ?>\n<root>\n'
         '  <row><car_model>a &amp; b</car_model><year_of_manufacture>2008</year_of_manufacture>'
         '<price>2.675</price><fuel>Petrol</fuel></row>\n'
         '  <row><car_model>x &lt; y</car_model><price>1e3</price></row>\n'
         '  <row><car_model>axze</car_model><year_of_manufacture>1999</year_of_manufacture></row>\n'
         '</root>\n')
FILES = {"in/a.csv": CSV_A, "in/b.csv": CSV_B, "in/sub/a.json": JSON_A, "in/a.xml": XML_A,
         "in/copy_of_a.csv": CSV_A}


def land(files: dict[str, str]) -> str:
    root = tempfile.mkdtemp(prefix="landing-")
    for name, body in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
    return root


def _int(v):
    try:
        return int(str(v).strip())
    except (TypeError, ValueError):
        return None


def _float(v):
    try:
        return float(str(v).strip())
    except (TypeError, ValueError):
        return None


def _text(v):
    return None if v is None or v == "" else v


def brute_force_records(files):
    recs = []
    rank = {"csv": 0, "json": 1, "xml": 2}
    for name in sorted(files, key=lambda n: (rank[n.rsplit(".", 1)[1]], n)):
        body, ext = files[name], name.rsplit(".", 1)[1]
        if ext == "csv":
            rows = list(csv.DictReader(io.StringIO(body)))
        elif ext == "json":
            rows = [json.loads(line) for line in body.splitlines() if line.strip()]
        else:
            rows = [{child.tag: child.text for child in r} for r in ET.fromstring(body).iter("row")]
        for r in rows:
            model = _text(r.get("car_model"))
            price = _float(r.get("price"))
            recs.append(((model.strip() if model is not None else None), _int(r.get("year_of_manufacture")),
                         None if price is None else float(np.rint(price * 100) / 100),
                         _text(r.get("fuel")), name))
    return recs


def test_staging_first_record_per_model(spark):
    root = land(FILES)
    result = cars.stage_used_cars(spark, root, os.path.join(tempfile.mkdtemp(), "staged"))
    recs = brute_force_records(FILES)
    want = {}
    for r in recs:
        want.setdefault(r[0], r)
    got = {r.car_model: tuple(r) for r in result.staged.collect()}
    assert got == want
    shape = {r.stage: (r.n_rows, r.n_columns) for r in cars.listing_shape(result).collect()}
    assert shape == {"parsed": (len(recs), 4), "staged": (len(want), 4)}
    again = cars.first_per_model(cars.parse_landed(spark, root))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(want.values(), key=str)


# Made-up prose for the test: CRLF, a lone CR, blank lines, double spaces, tabs,
# a no-break space, a missing final newline and mixed case.
TEXT_FILES = {
    "t/one.txt": "The cat  sat\r\non the mat.\n\nthe Cat\tsat\n",
    "t/two.txt": "the cat sat\rstill\n\n\nthe the",
    "t/three.txt": "The cat  sat\r\non the mat.\n\nthe Cat\tsat\n",
}


def test_word_count_brute_force(spark):
    root = land(TEXT_FILES)
    out = os.path.join(tempfile.mkdtemp(), "counts")
    got = {r.word: r.n for r in text.count_words(spark, root, 1, out).collect()}
    want = Counter()
    for body in TEXT_FILES.values():
        lines = body.split("\n")
        if body.endswith("\n"):
            lines = lines[:-1]
        for line in lines:
            if line.endswith("\r"):
                line = line[:-1]
            want.update(line.split(" "))
    assert got == dict(want)
    assert sum(got.values()) == sum(want.values())
    lines = spark.read.option("lineSep", "\n").text(out).collect()
    assert len(lines) == len(want)
    three = {r.word: r.n for r in text.count_words(spark, root, 3).collect()}
    assert three == {w: n for w, n in want.items() if n >= 3}


def test_word_count_matches_table_sql(spark, tmp_path):
    """Files written from a table of bodies count the same as SQL over that table."""
    from tests.conftest import tables_dir
    from tests.oracle import assert_matches

    t = tables_dir("odd")
    root = tmp_path / "landing"
    for row in spark.read.parquet(f"{t}/text_files.parquet").collect():
        target = root / row.file_name
        target.parent.mkdir(parents=True, exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write(row.body)
    assert_matches(text.count_words(spark, str(root), 3), text.WORD_COUNT_SQL, t)


def test_price_guide(spark):
    more = CSV_B.replace("1.115", "3").replace("kasen", "KASEN").replace("2011", "2010")
    files = {**FILES, "in/c.csv": more}
    prices: dict = {}
    bodies = set()
    for name in sorted(files):
        if files[name] not in bodies:
            bodies.add(files[name])
            for model, year, price, *_ in brute_force_records({name: files[name]}):
                if model and year is not None and price is not None:
                    prices.setdefault((model.lower(), year), []).append(price)
    found = {(r["car_model"], r["year_of_manufacture"]): r for r in cars.price_guide(spark, land(files)).collect()}
    assert found.keys() == prices.keys()
    for (model, year), own in prices.items():
        row = found[model, year]
        assert row["n_listings"] == len(own)
        assert np.allclose([row["q1_price"], row["median_price"], row["q3_price"]], np.quantile(own, [0.25, 0.5, 0.75]))
        earlier = max((y for m, y in prices if m == model and y < year), default=None)
        if earlier is None:
            assert row["change_pct"] is None
        else:
            assert np.isclose(row["change_pct"], 100 * (np.median(own) / np.median(prices[model, earlier]) - 1))
