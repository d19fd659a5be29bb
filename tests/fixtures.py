"""Small inputs built by the tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from interaction_prep import schemas


def review_rows(domain_entries: dict[str, dict[str, str]]) -> list[tuple]:
    """Reviews from ``{domain: {customer: "product/stars/verified ..."}}``.

    Every review gets its own id and its product as parent.
    """
    rows = []
    n = 0
    for domain, customers in domain_entries.items():
        for customer, entries in customers.items():
            for entry in entries.split():
                product, stars, verified = entry.split("/")
                n += 1
                rows.append(
                    (
                        f"R{n:04d}", "US", customer, product, product, f"title {product}", domain,
                        int(stars), 0, 0, "N", verified, "headline", "body",
                        dt.date(2015, 1, 1), 2015,
                    )
                )
    return rows


def reviews_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.REVIEWS)


# Source domain A and target domain B; used with floor 3 and ceiling 4.
SMALL_DOMAINS = {
    "A": {
        "10": "p1/5/Y p1/4/Y p2/5/Y p3/4/N p9/2/Y",
        "9": "p2/5/Y p3/5/Y p4/5/Y",
        "20": "p1/5/Y p2/5/Y p3/5/N p4/5/N",
        "30": "p8/5/Y p9/5/Y",
        "40": "p1/5/Y p2/5/Y p3/5/Y p4/5/Y p5/5/Y",
        "50": "p1/1/Y",
    },
    "B": {
        "10": "q1/5/Y q2/5/Y q3/5/Y",
        "9": "q3/5/Y q4/5/Y q5/5/Y",
        "20": "q1/5/Y q2/5/Y q6/5/Y",
    },
}

# Made-up purchases of one buyer, with price ties and no date ties.
BUYER_PURCHASES = [
    ("2019-01-05", "Kettle", 12),
    ("2019-01-20", "Lamp", 45),
    ("2019-03-01", "Rug", 12),
    ("2019-03-04", "Clock", 25),
    ("2019-05-03", "Shelf", 60),
    ("2019-05-10", "Mirror", 25),
]


def purchases_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Purchases from ``(purchase_id, name, date, product, price)`` tuples."""
    full = [
        (pid, name, dt.date.fromisoformat(d) if isinstance(d, str) else d, product, price,
         dt.datetime(2019, 1, 1))
        for pid, name, d, product, price in rows
    ]
    return spark.createDataFrame(full, schemas.PURCHASES)
