"""Requirement lists as browsers read them, and the sizes in them."""

import html
import random

from pyspark.sql import functions as F
from ludus.operators.catalog import hardware_needs


def test_sizes_in_gigabytes(spark):
    rows = [
        (1, {" memory ": "8\xa0GB RAM", "Storage": "1.5 TB"}, {"MEMORY": "512MB"}), (2, {"Memory": "4 gb or 8 GB"}, None),
        (3, {"Memory": "plenty", "Storage": "20 G"}, {}), (4, None, {"Memory": "about 1,5 GB"}),
    ]
    games = spark.createDataFrame(rows, "appid long, minimum_req map<string,string>, recommended_req map<string,string>")
    got = {r["appid"]: tuple(r)[1:] for r in hardware_needs(games).collect()}
    assert got == {1: (8.0, 0.5, 1536.0), 2: (4.0, None, None), 3: (None, None, None), 4: (None, 5.0, None)}
