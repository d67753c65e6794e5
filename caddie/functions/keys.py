"""Natural keys built from raw sales columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sales_id(
    order_number: str = "order_number",
    order_date: str = "order_date",
    product_label: str = "product_label",
) -> Column:
    """``<order_number>_<yyyy-MM-dd>_<label>``, text exactly as stored.

    ``concat`` is NULL as soon as one part is NULL, which is the staging rule;
    ``concat_ws`` would silently skip the missing part.
    """
    return F.concat(
        F.col(order_number).cast("string"),
        F.lit("_"),
        F.date_format(F.col(order_date), "yyyy-MM-dd"),
        F.lit("_"),
        F.col(product_label),
    )
