"""Estimates against exact answers, clusters against brute force, models on held-out rows,
and plan-shape checks."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.entities import CUSTOMERS
from ledgerlake.operators import clean, clusters, models
from ledgerlake.plans import estimates, reports
from ledgerlake.plans import models as model_jobs
from ledgerlake.plans.current import current_customers, current_transactions
from tests.support import data_dir


@pytest.fixture(scope="module")
def silver_tx(spark):
    return current_transactions(spark, data_dir("sf0.01")).cache()


def test_distinct_customers_within_bound(spark, silver_tx):
    approx = {
        r.event_date: r.approx_customers
        for r in estimates.approx_distinct_customers(silver_tx).collect()
    }
    exact = {
        r.d: r.n
        for r in silver_tx.filter("timestamp IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy(F.to_date("timestamp").alias("d"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(approx[d] - n) <= max(0.05 * n, 5)


def test_percentiles_within_rank_bound(spark, silver_tx):
    groups = defaultdict(list)
    for r in silver_tx.select("transaction_type", "amount").collect():
        groups[r.transaction_type].append(r.amount)
    for r in estimates.amount_percentiles(silver_tx).collect():
        values = sorted(groups[r.transaction_type])
        n = len(values)
        assert r.transactions == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, "estimate must be a value of the group"
            target = math.ceil(q * n)
            assert min(abs(p - target) for p in positions) <= 0.01 * n


def test_frequent_merchants_within_bound(spark, silver_tx):
    keys = Counter(
        r.k for r in silver_tx.filter("merchant IS NOT NULL")
        .select(F.lower(F.trim("merchant")).alias("k")).collect()
    )
    total = sum(keys.values())
    got = {r.merchant_key: r.approx_transactions for r in estimates.frequent_merchants(silver_tx).collect()}
    assert len(got) == min(20, len(keys))
    for k, c in got.items():
        assert abs(c - keys[k]) <= 0.001 * total
    twentieth = sorted(keys.values(), reverse=True)[min(19, len(keys) - 1)]
    for k, c in keys.items():
        if c > twentieth + 0.002 * total:
            assert k in got


def test_audit_sample_repeatable_and_bounded(spark, silver_tx):
    f = 0.01
    a = estimates.audit_sample(silver_tx, f, seed=3)
    b = estimates.audit_sample(silver_tx.repartition(13), f, seed=3)
    ids_a = [r.transaction_id for r in a.collect()]
    assert sorted(ids_a) == sorted(r.transaction_id for r in b.collect())
    assert len(ids_a) == len(set(ids_a))
    sizes = Counter(r.transaction_type for r in a.collect())
    for r in silver_tx.groupBy("transaction_type").count().collect():
        nf = r["count"] * f
        if nf >= 100:
            assert abs(sizes[r.transaction_type] - nf) <= 4 * math.sqrt(nf)
    other = {r.transaction_id for r in estimates.audit_sample(silver_tx, f, seed=4).collect()}
    assert other != set(ids_a)


def brute_force_clusters(rows):
    """Union-find over (customer_id, email, phone) rows: the test's own brute-force answer."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = defaultdict(list)
    for cid, email, phone in rows:
        if cid is None:
            continue
        find(cid)
        if email is not None and "@" in email:
            owners["e" + email].append(cid)
        digits = "".join(ch for ch in (phone or "") if ch in "0123456789")
        if len(digits) >= 10:
            owners["p" + digits[-10:]].append(cid)
    for ids in owners.values():
        for other in ids[1:]:
            parent[find(other)] = find(ids[0])
    comps = defaultdict(list)
    for cid in list(parent):
        comps[find(cid)].append(cid)
    out = {}
    for members in comps.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_clusters_match_brute_force_on_made_up_rows(spark):
    # Made-up customers: a chain through email and phone, formatted phones,
    # an email without '@', a short phone and NULLs.
    rows = [
        ("C1", "a@x", "0123456789"),
        ("C2", "a@x", None),
        ("C3", None, "+47 012-345-6789"),
        ("C4", "b@y", "9999999999"),
        ("C5", "b@y", "12345"),
        ("C6", "plain", None),
        ("C7", "plain", "12345"),
        ("C8", "c@z", "9999999999"),
        ("C9", None, None),
    ]
    df = spark.createDataFrame(rows, "customer_id string, email string, phone string")
    got = {
        r.customer_id: (r.cluster_id, r.cluster_size)
        for r in clusters.duplicate_customer_clusters(df).collect()
    }
    assert got == brute_force_clusters(rows)
    assert got["C3"] == ("C1", 3)


def test_clusters_match_brute_force_on_feed(spark):
    silver = current_customers(spark, data_dir("sf0.01"))
    rows = [(r.customer_id, r.email, r.phone) for r in silver.select("customer_id", "email", "phone").collect()]
    got = {
        r.customer_id: (r.cluster_id, r.cluster_size)
        for r in clusters.duplicate_customer_clusters(silver).collect()
    }
    assert got == brute_force_clusters(rows)


def test_merchant_descriptors_resolve_to_the_plain_name(spark):
    # Made-up merchant spellings.
    df = spark.createDataFrame(
        [
            ("Ne Cafe",), ("Ne Cafe",), ("NE CAFE",), ("Ne Cafe ",),
            ("POS PURCHASE Ne Cafe REF 123456 TERMINAL 123456 AUTH 1 NE CAFE SETTLEMENT BATCH 9",),
            ("Fu Café",),
        ],
        "merchant string",
    ).withColumn("amount", F.lit(1).cast("decimal(18,2)"))
    out = {r.merchant: (r.canonical_key, r.canonical_merchant) for r in models.merchant_name_resolution(df).collect()}
    assert {v for k, v in out.items() if "fu" not in k.lower()} == {("ne cafe", "Ne Cafe")}
    assert out["Fu Café"] == ("fu café", "Fu Café")


def test_overdraft_model_beats_base_rate_on_held_out_accounts(spark):
    from ledgerlake.entities import ACCOUNTS
    from ledgerlake.operators.snapshots import account_snapshots
    from ledgerlake.sources.feeds import read_feed
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    folder = data_dir("sf0.01")
    snaps = account_snapshots(clean.stage(read_feed(spark, folder, ACCOUNTS), ACCOUNTS))
    rows = models.account_risk_features(snaps, current_transactions(spark, folder))
    labelled = rows.filter("next_overdrawn IS NOT NULL").withColumn(
        "_test", F.pmod(F.xxhash64("account_id"), F.lit(5)) == 0
    ).cache()
    model = models.fit_overdraft_model(labelled.filter(~F.col("_test")))
    scored = model.transform(labelled.filter(F.col("_test")))
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol="next_overdrawn"
    ).evaluate(scored)
    assert auc > 0.55


def test_overdraft_model_holds_on_later_days(spark):
    from ledgerlake.entities import ACCOUNTS
    from ledgerlake.operators.snapshots import account_snapshots
    from ledgerlake.sources.feeds import read_feed
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    folder = data_dir("sf0.01")
    snaps = account_snapshots(clean.stage(read_feed(spark, folder, ACCOUNTS), ACCOUNTS))
    rows = models.account_risk_features(snaps, current_transactions(spark, folder))
    labelled = rows.filter("next_overdrawn IS NOT NULL").cache()
    days = sorted(r[0] for r in labelled.select("process_date").distinct().collect())
    cut = days[len(days) * 3 // 4]
    # Labels of training rows come from the next snapshot, which has to be before the cut too.
    known = account_known_by(snaps, cut)
    early = labelled.join(known, ["account_id", "process_date"], "left_semi")
    scored = models.fit_overdraft_model(early).transform(labelled.filter(F.col("process_date") >= cut))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="next_overdrawn").evaluate(scored)
    assert auc > 0.55


def account_known_by(snaps, day):
    """Snapshots whose successor is dated before ``day``."""
    following = F.lead("process_date").over(Window.partitionBy("account_id").orderBy("process_date"))
    return snaps.select("account_id", "process_date", following.alias("next")).filter(F.col("next") < day)


def test_segments_cover_every_customer_once(spark):
    folder = data_dir("sf0.001")
    seg = model_jobs.customer_segments(spark, folder)
    n = current_customers(spark, folder).count()
    assert seg.count() == n == seg.select("customer_id").distinct().count()
    assert {r.segment for r in seg.collect()} <= {0, 1, 2, 3}


def test_anomaly_scores_one_row_per_transaction(spark, silver_tx):
    scored = models.transaction_anomaly_scores(silver_tx)
    assert scored.count() == silver_tx.count()
    assert scored.filter("anomaly_score IS NULL OR anomaly_score < 0").count() == 0


def test_derived_feed_counts(spark):
    from ledgerlake.plans.models import derive_feeds_from_shared_tables

    feeds = derive_feeds_from_shared_tables(spark, data_dir("sf0.001"))
    counts = {r.entity: r["count"] for r in feeds.groupBy("entity").count().collect()}
    assert counts == {"customers": 316, "accounts": 3150, "transactions": 1090}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_avoid_pairs(spark):
    folder = data_dir("sf0.001")
    for df in (
        reports.customer_account_360(spark, folder),
        current_transactions(spark, folder),
        estimates.approx_top_merchants(spark, folder),
    ):
        text = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text


def test_dedup_limits_rows_before_the_shuffle(spark):
    plan = current_transactions(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "IsNotNull(transaction_id)" in text


def test_synthesized_feeds_are_repeatable_and_dirty(spark):
    from ledgerlake.operators.synth import synthesize_feeds

    day = __import__("datetime").date(2024, 5, 1)
    feeds = synthesize_feeds(spark, 2000, day, seed=5)
    again = synthesize_feeds(spark.newSession(), 2000, day, seed=5)
    for name in feeds:
        a = sorted(map(tuple, feeds[name].repartition(7).collect()), key=str)
        b = sorted(map(tuple, again[name].collect()), key=str)
        assert a == b
    tx = feeds["transactions"]
    n = tx.count()
    assert 20000 < n < 21000
    assert tx.filter("transaction_type = 'DEBIT'").count() > 0
    assert tx.filter("amount LIKE '-%'").count() > 0
    assert tx.groupBy("transaction_id").count().filter("count > 1").count() > 0
    cu = feeds["customers"]
    assert 0 < cu.filter("customer_id IS NULL").count() < 0.05 * cu.count()
    staged = clean.stage(cu, CUSTOMERS)
    assert staged.count() < cu.count()


def test_model_jobs_run_on_odd_rows(spark):
    folder = data_dir("odd")
    scored = model_jobs.overdraft_risk_model(spark, folder)
    n = scored.count()
    assert n == scored.select("account_id").distinct().count() > 0
    assert scored.filter("overdraft_probability IS NULL").count() == 0
    assert model_jobs.transaction_anomaly_scores(spark, folder).filter(
        "anomaly_score IS NULL"
    ).count() == 0


def test_anomaly_scores_match_brute_force(spark):
    import numpy as np

    silver = current_transactions(spark, data_dir("sf0.001"))
    got = models.transaction_anomaly_scores(silver).toPandas().set_index("transaction_id")
    df = silver.select("transaction_id", "account_id", "customer_id", "amount").toPandas()
    df["x"] = np.log1p(df["amount"].astype(float))

    def z(key):
        g = df.groupby(key, dropna=False)["x"]
        sd = g.transform(lambda s: s.std(ddof=1))
        mean = g.transform("mean")
        out = (df["x"] - mean) / sd
        return out.where(sd > 0)

    df["account_z"], df["customer_z"] = z("account_id"), z("customer_id")
    # NULL keys never match their statistics in the job (an equi-join on NULL).
    df.loc[df["account_id"].isna(), "account_z"] = np.nan
    df.loc[df["customer_id"].isna(), "customer_z"] = np.nan
    expected = df.set_index("transaction_id")
    for col in ("account_z", "customer_z"):
        a = got[col].astype(float).reindex(expected.index)
        b = expected[col].astype(float)
        assert ((a.isna() & b.isna()) | (abs(a - b) < 1e-9)).all(), col
    score = np.fmax(expected["account_z"].abs(), expected["customer_z"].abs()).fillna(0.0)
    assert (abs(got["anomaly_score"].reindex(expected.index) - score) < 1e-9).all()


def test_segments_are_repeatable_and_ordered_by_turnover(spark):
    folder = data_dir("sf0.01")
    a = model_jobs.customer_segments(spark, folder).toPandas().set_index("customer_id")
    b = model_jobs.customer_segments(spark, folder).toPandas().set_index("customer_id")
    assert (a["segment"] == b["segment"].reindex(a.index)).all()
    import numpy as np

    f = np.sign(a["total_transaction_amount"].astype(float)) * np.log1p(
        a["total_transaction_amount"].astype(float).abs()
    )
    means = f.groupby(a["segment"]).mean()
    assert list(means.index) == sorted(means.index)
    assert means.is_monotonic_increasing
