"""Seed files: header CSV with CRLF line ends; region NA is a value."""

import os

from revlens.sources.seeds import read_seed_csv, write_seed_csv


def test_geo_region_na_stays_a_value(spark, tmp_path):
    # A made-up seed row whose region code is the text NA.
    rows = spark.createDataFrame([("g1", "Canada", "NA"), ("g2", "Peru", None)], "geo_id string, country string, region string")
    path = str(tmp_path / "geos")
    write_seed_csv(rows, path)
    with open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0], "rb") as fh:
        assert b"\r\n" in fh.read()
    back = {r.geo_id: r.region for r in read_seed_csv(spark, path, "geos").collect()}
    assert back == {"g1": "NA", "g2": None}
