"""Whole-warehouse runs: layer row counts agree, and the gold views follow a
later silver reload without being published again."""

from __future__ import annotations

import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from tierhouse.plans import loads, operator_jobs
from tierhouse.plans.model import Model
from tierhouse.schemas import BRONZE_SCHEMAS, BRONZE_TABLES, SILVER_SCHEMAS
from tierhouse.sources.tables import read_typed
from tierhouse.warehouse import Warehouse


def _wh(spark, scratch_dir):
    tag = uuid.uuid4().hex[:6]
    return Warehouse(spark, f"{scratch_dir}/wh-{tag}",
                     namespaces={"bronze": f"b_{tag}", "silver": f"s_{tag}", "gold": f"g_{tag}"})


def test_refresh_counts(spark, data_dir, scratch_dir):
    wh = _wh(spark, scratch_dir)
    lines = spark.read.parquet(f"{data_dir}/sf0.001/extract_lines.parquet")
    result = loads.refresh_warehouse(wh, lines)
    rows = {(layer, t): n for layer, t, n in result.rows()}
    assert len(rows) == 15
    report = loads.bronze_file_report(wh).collect()
    for t in BRONZE_TABLES:
        assert rows[("bronze", t)] == sum(r["loaded_rows"] for r in report if r["table_name"] == t)
        assert rows[("silver", t)] == spark.table(wh.view_name("silver", t)).count()
        if t != "crm_cust_info":
            assert rows[("silver", t)] == rows[("bronze", t)]
    assert rows[("gold", "fact_sales")] >= rows[("silver", "crm_sales_details")]
    fact = spark.table(wh.view_name("gold", "fact_sales"))
    dim = spark.table(wh.view_name("gold", "dim_customers"))
    # every non-NULL customer key of the stored fact is a key of the stored dimension
    orphans = fact.where("customer_key IS NOT NULL").join(dim, "customer_key", "left_anti").count()
    assert orphans == 0


def test_gold_views_follow_silver_reload(spark, data_dir, scratch_dir):
    wh = _wh(spark, scratch_dir)
    first, second = f"{data_dir}/sf0.001", f"{data_dir}/odd"
    loads.load_silver_layer(wh, lambda t: read_typed(spark, first, t))
    loads.publish_gold_layer(wh)
    view = wh.view_name("gold", "dim_products")
    assert spark.table(view).count() == Model(spark, first).dim_products.count()
    loads.load_silver_layer(wh, lambda t: read_typed(spark, second, t))
    assert spark.table(view).count() == Model(spark, second).dim_products.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_gold_views_hold_the_gold_tables(spark, data_dir, scratch_dir, folder):
    """Keys and all, also in a session that only attaches to the stored layers."""
    wh, src = _wh(spark, scratch_dir), f"{data_dir}/{folder}"
    loads.load_silver_layer(wh, lambda t: read_typed(spark, src, t))
    loads.publish_gold_layer(wh)
    later = Warehouse(spark, wh.root, {layer: f"later_{name}" for layer, name in wh.namespaces.items()})
    later.attach()
    with pytest.raises(KeyError):
        later.read("gold", "dim_suppliers")
    model = Model(spark, src)
    for table in loads.GOLD_TABLES:
        assert Counter(later.read("gold", table).collect()) == Counter(getattr(model, table).collect()), table


def test_reports_over_stored_layers_equal_recomputed(spark, data_dir, scratch_dir):
    from tierhouse.plans import reports
    from tierhouse.plans.model import StoredModel
    wh = _wh(spark, scratch_dir)
    src = f"{data_dir}/odd"
    loads.load_silver_layer(wh, lambda t: read_typed(spark, src, t))
    loads.materialize_gold(wh)
    stored, fresh = StoredModel(wh), Model(spark, src)
    for report in (reports.by_year_country_category, reports.monthly, reports.by_customer_segment):
        got = sorted(map(tuple, report(stored.sales_base).collect()), key=repr)
        want = sorted(map(tuple, report(fresh.sales_base).collect()), key=repr)
        assert got == want
    got = sorted(map(tuple, reports.lifetime(stored.sales_with_products, stored.dim_customers)
                     .drop("customer_key").collect()), key=repr)
    want = sorted(map(tuple, reports.lifetime(fresh.sales_with_products, fresh.dim_customers)
                      .drop("customer_key").collect()), key=repr)
    assert got == want


def test_load_report_counts_and_seconds(spark, data_dir, scratch_dir):
    wh = _wh(spark, scratch_dir)
    lines = spark.read.parquet(f"{data_dir}/sf0.001/extract_lines.parquet")
    result = loads.refresh_warehouse(wh, lines)
    timed = [t for t in result.loads if t.layer in ("bronze", "silver")]
    assert len(timed) == 12
    for t in timed:
        assert t.seconds >= 0
        assert t.row_count == wh.read(t.layer, t.table).count()


def test_loading_one_table_keeps_the_others(spark, data_dir, scratch_dir):
    wh = _wh(spark, scratch_dir)
    first, second = f"{data_dir}/sf0.001", f"{data_dir}/odd"
    wh.load_layer("bronze", {t: (lambda t=t: read_typed(spark, first, t)) for t in BRONZE_TABLES})
    wh.load_layer("bronze", {"erp_loc_a101": lambda: read_typed(spark, second, "erp_loc_a101")})
    for t in BRONZE_TABLES:
        source = second if t == "erp_loc_a101" else first
        assert wh.read("bronze", t).count() == read_typed(spark, source, t).count()


def test_loads_at_once_keep_apart(spark, data_dir, scratch_dir):
    """Several loads of one layer all succeed, and each reads its own rows."""
    wh = _wh(spark, scratch_dir)
    small = read_typed(spark, f"{data_dir}/sf0.001", "erp_px_cat_g1v2").select("id")

    def load(n: int) -> int:
        run_id = f"run-{n}"
        wh.load_layer("silver", {"t": lambda: small.limit(n)}, run_id=run_id)
        return wh.read_run("silver", run_id, "t").count()

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(load, range(1, 9))) == list(range(1, 9))
    assert wh.folders("silver")["t"][0].startswith("runs/run-")


def test_single_table_reload_reaches_gold(spark, data_dir):
    source_dir = f"{data_dir}/sf0.001"
    rows = {(r.layer, r.table_name): (r.rows_before, r.rows_after)
            for r in operator_jobs.single_table_reload(spark, source_dir).collect()}
    model = Model(spark, source_dir)
    assert len(rows) == 9
    for table in BRONZE_TABLES:
        count = model.silver(table).count()
        assert rows["silver", table] == (0 if table == "erp_loc_a101" else count, count)
    assert rows["gold", "dim_customers"][1] == model.customer_attributes.count()
    assert rows["gold", "fact_sales"][1] == model.fact_sales.count()


def test_recreated_tables_are_empty_and_typed(spark, data_dir):
    rows = operator_jobs.recreate_typed_tables(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == 12
    for r in rows:
        schema = (BRONZE_SCHEMAS if r.layer == "bronze" else SILVER_SCHEMAS)[r.table_name]
        assert r.column_names == schema.names
        assert r.column_types == [f.dataType.simpleString() for f in schema]
        assert r.rows_before > 0 and r.rows_after == 0
