"""The monitored shop's own data: checkout lines, cart totals and the product listing.

Products and sellers are dimension tables and cart lines the fact table.  The joins
are plain equi-joins; adaptive execution broadcasts a dimension side when its
measured size is below the broadcast threshold and shuffles otherwise.  Totals
aggregate per cart with a map-side partial step, so a hot cart is pre-summed in
every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Tax applied by the slow checkout path when a product's seller is missing.
DEFAULT_TAX_RATE = 0.08
PRODUCT_PAGE_SIZE = 20


def _resolved_lines(cart_items: DataFrame, products: DataFrame, sellers: DataFrame, how_seller: str) -> DataFrame:
    prods = products.select(
        F.col("id").alias("product_id"), "name", "price", "seller_id"
    )
    sells = sellers.select(F.col("id").alias("seller_id"), "tax_rate")
    return cart_items.join(prods, "product_id", "inner").join(sells, "seller_id", how_seller)


def checkout_lines(cart_items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every cart line with its product's name and price and its seller's tax rate.

    Lines whose product or seller is missing drop out.
    """
    return _resolved_lines(cart_items, products, sellers, "inner").select(
        "id", "cart_id", "product_id", "quantity", "name", "price", "seller_id", "tax_rate"
    )


def _totals(cart_items: DataFrame, lines: DataFrame) -> DataFrame:
    carts = cart_items.select("cart_id").distinct()
    money = "decimal(20,6)"
    amount = F.col("price").cast(money) * F.col("quantity") * (F.lit(1).cast(money) + F.col("tax_rate").cast(money))
    sums = lines.groupBy("cart_id").agg(F.sum(amount).alias("raw_total"), F.count(F.lit(1)).alias("item_count"))
    return carts.join(sums, "cart_id", "left").select(
        "cart_id",
        F.round(F.coalesce("raw_total", F.lit(0).cast("decimal(38,6)")), 2).cast("double").alias("total"),
        F.coalesce("item_count", F.lit(0).cast("long")).alias("item_count"),
    )


def cart_totals(cart_items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per cart: sum of price x quantity x (1 + tax) over resolvable lines, rounded once to cents.

    ``item_count`` counts lines, not units; a cart with no resolvable line gives 0.0 and 0.
    """
    return _totals(cart_items, checkout_lines(cart_items, products, sellers))


def cart_totals_default_tax(cart_items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """As ``cart_totals``, but a line whose seller is missing is taxed at 8% instead of dropped."""
    lines = _resolved_lines(cart_items, products, sellers, "left").withColumn(
        "tax_rate", F.coalesce("tax_rate", F.lit(DEFAULT_TAX_RATE))
    )
    return _totals(cart_items, lines)


def list_products(products: DataFrame, page_size: int = PRODUCT_PAGE_SIZE) -> DataFrame:
    """The product page: the ``page_size`` products with the smallest ids, ranked by id.

    ``orderBy().limit()`` plans a top-k in every partition, so only ``page_size`` rows
    per partition reach the final sort.
    """
    page = products.select("id", "name", "price").orderBy("id").limit(page_size)
    return page.withColumn("rank", F.row_number().over(Window.orderBy("id")))
