import tempfile

from basketlens.schema import PURCHASE_SCHEMA
from basketlens.sources.purchase_files import read_purchase_csv, write_purchase_csv
from basketlens.sources.tables import purchases

# Made-up rows for the test: spaces kept, an empty text, nulls, a non-ASCII city.
ODD = [
    (1, "Male", None, " Chicago", "Silver ", 10.5, None, 4.5, True, 0, "", "kaggle"),
    (2, None, 40, "Zürich", "gold", 0.01, 3, None, False, None, None, "kaggle"),
    (3, "Female", 18, "Miami", "Gold", 100000.0, 10000, 1.0, None, 3650, "Unknown", "generated"),
]


def test_csv_round_trip_keeps_values_and_nulls(spark, odd):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.createDataFrame(ODD, PURCHASE_SCHEMA).unionByName(purchases(spark, odd))
    write_purchase_csv(rows, folder)
    back = read_purchase_csv(spark, folder)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in PURCHASE_SCHEMA]

    def norm(r):
        d = r.asDict()
        d["discount_applied"] = bool(d["discount_applied"])
        return tuple(sorted(d.items(), key=lambda x: x[0]))

    assert sorted(map(norm, back.collect()), key=str) == sorted(map(norm, rows.collect()), key=str)
