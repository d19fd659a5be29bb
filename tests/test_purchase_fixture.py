"""Window annotations of one buyer's purchases, computed by hand."""

from interaction_prep.operators.history import purchase_history_windows
from tests.fixtures import BUYER_PURCHASES, purchases_df

EXPECTED = {
    # product: price_rank, price_dense_rank, avg, sum, max, max_of_last2, count, since, until
    "Kettle": (1, 4, 12.0, 12, 12, 12, 1, None, 15),
    "Lamp": (5, 2, 28.5, 57, 45, 45, 2, 15, 40),
    "Rug": (1, 4, 23.0, 69, 45, 45, 3, 40, 3),
    "Clock": (3, 3, 23.5, 94, 45, 25, 4, 3, 60),
    "Shelf": (6, 1, 30.8, 154, 60, 60, 5, 60, 7),
    "Mirror": (3, 3, 29.83, 179, 60, 60, 6, 7, None),
}


def test_one_buyer(spark):
    rows = [(i, "Robin", d, p, price) for i, (d, p, price) in enumerate(BUYER_PURCHASES)]
    out = purchase_history_windows(purchases_df(spark, rows)).collect()
    got = {
        r["product"]: (
            r["price_rank"], r["price_dense_rank"], r["avg_to_date"], r["accumulating_sum"],
            r["max_to_date"], r["max_of_last2"], r["items_to_date"],
            r["days_from_last_purchase"], r["days_before_next_purchase"],
        )
        for r in out
    }
    assert got == EXPECTED


def test_same_day_ties_and_null_names(spark):
    rows = [
        (3, None, "2020-01-01", "a", 10),
        (1, None, "2020-01-01", "b", None),
        (2, None, "2020-01-03", "c", 4),
        (5, "x", "2020-01-01", "d", 7),
    ]
    out = {r["purchase_id"]: r for r in purchase_history_windows(purchases_df(spark, rows)).collect()}
    # Same-day rows share running values; neighbours follow purchase_id within a day.
    assert out[1]["items_to_date"] == out[3]["items_to_date"] == 2
    assert out[1]["accumulating_sum"] == 10 and out[3]["avg_to_date"] == 10.0
    assert out[1]["days_from_last_purchase"] is None and out[3]["days_from_last_purchase"] == 0
    assert out[3]["days_before_next_purchase"] == 2
    assert out[1]["max_of_last2"] is None and out[3]["max_of_last2"] == 10
    assert out[1]["price_rank"] == 1 and out[2]["price_rank"] == 2
    assert out[1]["price_dense_rank"] == 3
    assert out[5]["items_to_date"] == 1


def test_inline_table_with_iso_dates(spark):
    from interaction_prep.sources.inline import inline_table

    rows = [("Robin", d, p, price) for d, p, price in BUYER_PURCHASES] + [("Robin", "2018-13-40", "Bad", 1)]
    df = inline_table(spark, rows, ["name", "date", "product", "price"], ("date",))
    assert dict(df.dtypes)["date"] == "date"
    dates = {r["product"]: r["date"] for r in df.collect()}
    assert str(dates["Kettle"]) == "2019-01-05" and dates["Bad"] is None
