"""ERP customer numbers that match no CRM customer, and whom they likely mean."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions import rules as R
from tierhouse.operators.joins import fits_broadcast, pin
from tierhouse.params import PINNED, LoadParams
from tierhouse.plans.model import Model

# Most shortened forms that are sent to every task instead of being shuffled.
MAX_SENT = 500_000


def common_form(number: str) -> Column:
    """A customer number in capitals, without spaces, hyphens and one leading NAS."""
    letters = F.translate(number, string.ascii_lowercase + " -", string.ascii_uppercase)
    return R.strip_id_prefix(letters)


def _shortened(forms: DataFrame, form: str, side: str) -> DataFrame:
    """Each form whole (``at`` 0) and without each of its characters."""
    return forms.select(F.expr(
        f"inline(transform(sequence(0, length({form})), i -> named_struct("
        f"'key', concat(substring({form}, 1, i - 1), substring({form}, i + 1)),"
        f"'{side}_at', i, '{side}_gone', substring({form}, i, 1))))"))


def _whole(side: str) -> Column:
    """The form that a shortened one was made from."""
    return F.expr(f"if({side}_at = 0, key, concat(substring(key, 1, {side}_at - 1), {side}_gone, "
                  f"substring(key, {side}_at)))")


def one_error_apart(forms: DataFrame, others: DataFrame, max_sent: int = MAX_SENT) -> DataFrame:
    """Pairs of a ``form`` and an ``other_form`` that one typing error
    separates: a character replaced, missing or extra, or two neighbours swapped.

    Two such forms are equal once each has lost at most one character, so they
    meet in an equality join; where and what they lost tells the error, and
    the forms themselves.  ``others`` may be many: they are never sent whole
    to a task, and ``forms`` only while at most ``max_sent`` shortened ones.
    """
    own = _shortened(forms, "form", "own")
    own = F.broadcast(own) if fits_broadcast(own, max_sent) else own.hint("merge")
    met = own.join(_shortened(others, "other_form", "other"), "key")
    swapped = (F.abs(F.col("own_at") - F.col("other_at")) == 1) & (F.col("own_gone") == F.col("other_gone"))
    near = (F.least("own_at", "other_at") == 0) | (F.col("own_at") == F.col("other_at")) | swapped
    pairs = met.where(near).select(_whole("own").alias("form"), _whole("other").alias("other_form"))
    return pairs.where("form != other_form").distinct()


def match_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per ERP table and unmatched number: the typing errors (0 or 1)
    to the closest CRM numbers, how many are that close, and the number if it is
    the only one.  Takes raw tables; NULL numbers are left out.

    The CRM numbers are joined by sorting: Spark takes the stored ones for
    smaller than they are, and would send them whole through the driver."""
    numbers = customers.select("cst_key").where("cst_key IS NOT NULL").distinct()
    given = demographics.select(F.lit("erp_cust_az12").alias("table_name"), "cid",
                                R.strip_id_prefix("cid").alias("cleaned")).unionByName(
        locations.select(F.lit("erp_loc_a101").alias("table_name"), "cid", R.remove_id_hyphens("cid").alias("cleaned")))
    unmatched = pin(given.where("cid IS NOT NULL").distinct()
                    .join(numbers.hint("merge"), F.col("cleaned") == F.col("cst_key"), "left_anti")
                    .select("table_name", "cid", common_form("cid").alias("form")))
    forms = pin(numbers.groupBy(common_form("cst_key").alias("other_form")).agg(
        F.count("*").alias("n"), F.min("cst_key").alias("number")))
    same = forms.select(F.col("other_form").alias("form"), F.col("n").alias("same_n"), F.col("number").alias("same_number"))
    compared = pin(unmatched.join(same.hint("merge"), "form", "left"))
    open_forms = compared.where("same_n IS NULL").select("form").distinct()
    near = one_error_apart(open_forms, forms).join(forms.hint("merge"), "other_form").groupBy("form").agg(
        F.sum("n").alias("near_n"), F.min("number").alias("near_number"))
    candidates = F.coalesce("same_n", "near_n", F.lit(0).cast("long"))
    return compared.join(near.hint("merge"), "form", "left").select(
        "table_name", "cid",
        F.when(F.col("same_n").isNotNull(), 0).when(F.col("near_n").isNotNull(), 1).alias("errors"),
        candidates.alias("candidates"),
        F.when(candidates == 1, F.coalesce("same_number", "near_number")).alias("customer_number"))


def erp_customer_matching(spark: SparkSession, source_dir: str, params: LoadParams = PINNED) -> DataFrame:
    """The CRM customer that each unmatched ERP customer number likely means."""
    model = Model(spark, source_dir, params)
    return match_customers(*[model.bronze(t) for t in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")])
