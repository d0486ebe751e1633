"""Row types of the shop database's change topics and loaders for their envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import epoch_micros
from tributary.operators.changelog import current_rows, read_envelopes
from tributary.sources import read_table, topic_messages

CHANGE_LOG = "shop_changes"
TOPIC_PREFIX = "shop.public."

# Row types per table. ``customers`` carries both spellings of the first-name column: the
# source renamed ``fname`` to ``given_name`` while the log was being written.
ROW_DDL = {
    "customers": ("id bigint, fname string, given_name string, lname string, email string, "
                  "street string, zip string, city string, phone string, status int, "
                  "registered bigint"),
    "phones": "id bigint, customer_id bigint, type string, value string, preferred boolean",
    "orders": "id bigint, order_date int, purchaser_id bigint",
    "order_lines": "id bigint, order_id bigint, product_id bigint, quantity int, price double",
    "shipments": "shipment_id bigint, order_id bigint, origin string, destination string, "
                 "is_arrived boolean",
    "reviews": "id bigint, item_id string, review_text string",
    "stock_moves": "id bigint, sku string, delta int",
}
ROW_KEY = {"shipments": "shipment_id"}


def key_of(table: str) -> str:
    return ROW_KEY.get(table, "id")


def change_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CHANGE_LOG)


def envelopes(spark: SparkSession, root: str, table: str, log: DataFrame | None = None) -> DataFrame:
    """Parseable change envelopes of ``shop.public.<table>``, from the change log in ``root`` or
    from an already loaded (e.g. persisted, shared) ``log``."""
    src = log if log is not None else change_log(spark, root)
    return read_envelopes(topic_messages(src, TOPIC_PREFIX + table), ROW_DDL[table])


def current(spark: SparkSession, root: str, table: str, log: DataFrame | None = None) -> DataFrame:
    """Live rows of a table: the image of the highest-lsn change per key, deletes removed.
    Columns: the row's fields and ``last_seq``."""
    cur = current_rows(envelopes(spark, root, table, log), key_of(table))
    return cur.select("after.*", "last_seq")


def customer_fields(img: str = "after") -> list:
    """Customer image fields with the rename bridged and ``registered`` as a timestamp."""
    i = F.col(img)
    return [i["id"].alias("id"), F.coalesce(i["fname"], i["given_name"]).alias("fname"),
            i["lname"].alias("lname"), i["email"].alias("email"), i["street"].alias("street"),
            i["zip"].alias("zip"), i["city"].alias("city"), i["phone"].alias("phone"),
            i["status"].alias("status"), epoch_micros(i["registered"]).alias("registered")]


def current_customers(spark: SparkSession, root: str, log: DataFrame | None = None) -> DataFrame:
    cur = current_rows(envelopes(spark, root, "customers", log), "id")
    return cur.select(*customer_fields("after"), "last_seq")
