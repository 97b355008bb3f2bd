"""Live jobs give the same result after a stop at any commit, and touch only what a batch concerns."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from blocktally import LedgerError, open_ledger, streaming
from blocktally.operators.joins import Lookup
from blocktally.settings import BACKFILL_BYTES, BROADCAST_BYTES, BUCKET_BYTES
from blocktally.sinks.tables import BatchTable
from blocktally.sources.schemas import SCHEMAS
from blocktally.storage import Folder
from blocktally.streaming import (
    BalanceDrops,
    DistinctRewards,
    EarningSessions,
    GatewayDays,
    LiveSupply,
    PricedRewards,
    RewardSettlement,
    WalletStates,
)
from blocktally.streaming.buckets import MIN_BUCKETS, MAX_BUCKETS, bucket_count
from blocktally.streaming.job import read_parquet_stream
from tests.ledgers import HUGE_AMOUNT, UNITS_PER_TOKEN, write_ledger
from tests.support import (
    arrow_table,
    assert_matches_sql,
    configured,
    create_df,
    run_checks_in_background,
    collect_tuples,
)

DAY_SECONDS = 86_400

JOBS = [getattr(streaming, name) for name in streaming.__all__ if name.islower()]


def states(*rows):
    return [
        ("A", block, tokens * UNITS_PER_TOKEN, *[None] * 5) for block, tokens in rows
    ]


def rewards(*times):
    return [(1, time, "", "A", "g", UNITS_PER_TOKEN) for time in times]


class TestResumingAfterStops:
    """The second batch stops once just before its first commit, and then right after each of its commits."""

    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, awkward, tmp_path_factory):
        commit = Folder.write_json
        stops = Counter()
        target = tmp_path_factory.mktemp("stopped")

        def commit_and_stop(folder, name, document):
            job_name = Path(folder.path).relative_to(target).parts[0]
            if document.get("batch") != "stream-1" or stops[job_name]:
                commit(folder, name, document)
            if document.get("batch") == "stream-1":
                stops[job_name] += 1
                raise InterruptedError

        def check(job):
            for attempt in range(1, 6):
                try:
                    result = job(spark, awkward, str(target))
                    break
                except StreamingQueryException:
                    assert stops[job.__name__] == attempt
            assert stops[job.__name__] >= 2
            assert_matches_sql(result, job, awkward)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Folder, "write_json", commit_and_stop)
            yield from run_checks_in_background(request, "job", check)

    @pytest.mark.parametrize("job", JOBS)
    def test_nothing_is_lost_or_doubled(self, outcomes, job):
        outcomes[job].result()


@pytest.mark.parametrize("live_job", [DistinctRewards, LiveSupply])
def test_compaction_bounds_the_folders_and_changes_nothing(
    spark, awkward, monkeypatch, live_job
):
    monkeypatch.setattr("blocktally.sinks.tables.MAX_FOLDERS", 2)
    job = live_job(spark)
    assert_matches_sql(
        job.backfill(awkward, batches=4), getattr(streaming, job.name), awkward
    )
    appended = job.rewards if live_job is DistinctRewards else job.standings
    middle = appended.partitions[len(appended.partitions) // 2]
    assert (
        len({Path(file).parent for file in appended.read([middle]).inputFiles()}) <= 2
    )
    assert appended.superseded_folders()


@pytest.mark.parametrize("live_job", [BalanceDrops, RewardSettlement])
def test_narrow_stretches_change_nothing(spark, awkward, live_job):
    result = live_job(spark, stretch_blocks=37).backfill(awkward, batches=4)
    assert_matches_sql(result, getattr(streaming, live_job.name), awkward)


def test_a_late_state_changes_and_withdraws_alerts_in_later_stretches(spark):
    job = BalanceDrops(spark, stretch_blocks=10)
    job.apply("first", create_df(spark, states((1, 40), (55, 10)), "accounts"))
    assert collect_tuples(job.result()) == [
        ("A", 55, 10 * UNITS_PER_TOKEN, 1, 40 * UNITS_PER_TOKEN)
    ]
    job.apply("second", create_df(spark, states((22, 25)), "accounts"))
    assert collect_tuples(job.result()) == [
        ("A", 55, 10 * UNITS_PER_TOKEN, 22, 25 * UNITS_PER_TOKEN)
    ]
    job.apply("third", create_df(spark, states((33, 15)), "accounts"))
    assert collect_tuples(job.result()) == []


def test_a_statement_table_can_follow_new_prices(spark):
    prices = [(0, 2 * UNITS_PER_TOKEN)]
    job = PricedRewards(spark, lambda: create_df(spark, prices, "oracle_prices"))
    job.apply("first", create_df(spark, rewards(0), "rewards"))
    prices.append((1, 3 * UNITS_PER_TOKEN))
    job.apply("second", create_df(spark, rewards(1), "rewards"))
    assert collect_tuples(job.result().orderBy("timestamp").select("usd_amount")) == [
        (2.0,),
        (3.0,),
    ]


def test_a_stream_reads_only_the_columns_that_its_job_needs(
    spark, tmp_path, monkeypatch
):
    create_df(spark, states((1, 1)), "accounts").write.parquet(str(tmp_path / "inbox"))
    job, seen = LiveSupply(spark), []
    monkeypatch.setattr(job, "apply", lambda batch, rows: seen.append(rows.columns))
    job.start(
        read_parquet_stream(spark, "accounts", str(tmp_path / "inbox"))
    ).awaitTermination()
    assert seen == [["address", "block", "balance"]]


def test_a_late_reward_joins_two_sessions(spark):
    job = EarningSessions(spark)
    job.apply(
        "first",
        create_df(spark, rewards(0, 6 * DAY_SECONDS, 9 * DAY_SECONDS + 1), "rewards"),
    )
    assert job.result().count() == 3
    job.apply("late", create_df(spark, rewards(3 * DAY_SECONDS), "rewards"))
    assert [row[3] for row in sorted(collect_tuples(job.result()))] == [3, 1]


def test_a_batch_rewrites_only_its_days_and_only_once(spark):
    job = GatewayDays(spark)
    job.apply("first", create_df(spark, rewards(0, DAY_SECONDS), "rewards"))
    untouched = job.days.read([0]).inputFiles()
    for _ in range(2):
        job.apply("second/try", create_df(spark, rewards(DAY_SECONDS), "rewards"))
    assert job.days.read([0]).inputFiles() == untouched
    assert [row[2] for row in sorted(collect_tuples(job.result()))] == [1, 2]
    (superseded,) = job.days.superseded_folders()
    assert superseded.endswith("part=1") and job.days.has_applied("second/try")


def test_a_stopped_merge_leaves_the_previous_table(spark, tmp_path):
    job = WalletStates(spark, str(tmp_path))
    job.apply("first", create_df(spark, states((5, 1)), "accounts"))
    before = collect_tuples(job.result())
    with pytest.raises(Exception, match="stopped"):
        job.wallets.merge(
            "second",
            job.result(),
            lambda both: both.filter("isnull(raise_error('stopped'))"),
        )
    assert collect_tuples(WalletStates(spark, str(tmp_path)).result()) == before


def test_a_table_keeps_its_partitioning(spark, tmp_path):
    BatchTable(Folder(spark, str(tmp_path)), "id bigint", "id div 2").write(
        "first", spark.range(3)
    )
    with pytest.raises(LedgerError, match="partitioned by"):
        BatchTable(Folder(spark, str(tmp_path)), "id bigint", "id div 3")


def test_a_running_job_picks_up_new_files(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = WalletStates(spark, str(tmp_path))
    query = job.start(
        read_parquet_stream(spark, "accounts", str(inbox)), every="100 milliseconds"
    )
    try:
        for block, tokens in [(9, 2), (4, 7)]:
            pq.write_table(
                arrow_table(states((block, tokens)), SCHEMAS["accounts"]),
                tmp_path / "draft",
            )
            (tmp_path / "draft").rename(inbox / f"{block}.parquet")
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    current = job.result().select("block", "balance", "first_block", "peak_balance")
    assert collect_tuples(current) == [(9, 2 * UNITS_PER_TOKEN, 4, 7 * UNITS_PER_TOKEN)]


def test_a_table_of_many_files_is_streamed_in_place(spark, awkward, tmp_path):
    open_ledger(spark, awkward)["accounts"].repartition(5).write.parquet(
        str(tmp_path / "accounts.parquet")
    )
    result = streaming.account_state_upsert(spark, tmp_path, str(tmp_path))
    assert_matches_sql(result, streaming.account_state_upsert, awkward)
    assert not (tmp_path / "account_state_upsert/history").exists()
    assert (
        len(list((tmp_path / "account_state_upsert/wallets/commits").glob("*.json")))
        == 3
    )


def test_a_rerun_takes_in_added_files_once_however_old_they_are(spark, tmp_path):
    inbox = tmp_path / "rewards.parquet"
    inbox.mkdir()
    for names, entries in [("a", 1), ("bc", 3), ("", 3)]:
        for name in names:
            pq.write_table(
                arrow_table(rewards(0), SCHEMAS["rewards"]), inbox / f"{name}.parquet"
            )
        if "c" in names:
            os.utime(inbox / "c.parquet", (DAY_SECONDS, DAY_SECONDS))
        assert collect_tuples(
            streaming.gateway_daily_refresh(spark, tmp_path, str(tmp_path)).select(
                "entries"
            )
        ) == [(entries,)]


def test_a_copied_table_that_has_grown_is_not_passed_over_in_silence(spark, tmp_path):
    streaming.gateway_daily_refresh(
        spark, write_ledger(tmp_path / "ledger", rewards=rewards(0)), str(tmp_path)
    )
    with pytest.raises(LedgerError, match="has changed"):
        streaming.gateway_daily_refresh(
            spark,
            write_ledger(tmp_path / "ledger", rewards=rewards(0, 1)),
            str(tmp_path),
        )


@pytest.mark.parametrize("file", ["rewards.parquet", "rewards.parquet/only.parquet"])
def test_a_changed_amount_never_gives_stale_rows(spark, tmp_path, file):
    def refresh(amount):
        (tmp_path / file).parent.mkdir(exist_ok=True)
        pq.write_table(
            arrow_table([(1, 0, "", "A", "g", amount)], SCHEMAS["rewards"]),
            tmp_path / file,
        )
        return collect_tuples(
            streaming.gateway_daily_refresh(spark, tmp_path, str(tmp_path)).select(
                "amount"
            )
        )

    assert refresh(5) == [(5,)]
    with pytest.raises(LedgerError, match="has changed"):
        refresh(9)


def test_a_backfill_is_cut_by_bytes(spark, awkward, tmp_path):
    open_ledger(spark, awkward)["accounts"].repartition(5).write.parquet(
        str(tmp_path / "accounts.parquet")
    )
    with configured(spark, {BACKFILL_BYTES.key: 1}):
        streaming.account_state_upsert(spark, tmp_path, str(tmp_path))
    assert (
        len(list((tmp_path / "account_state_upsert/wallets/commits").glob("*.json")))
        == 5
    )


@pytest.mark.parametrize(
    "live_job", [WalletStates, LiveSupply, RewardSettlement, BalanceDrops]
)
def test_a_small_batch_costs_the_same_on_a_table_ten_times_as_large(
    spark, tmp_path, monkeypatch, live_job
):
    taken_up, narrow = [], Lookup.narrow

    def counting(lookup, facts, key):
        taken_up.append(narrow(lookup, facts, key).count())
        return narrow(lookup, facts, key)

    def rows_after(job, batch, wallets, blocks):
        balances = (
            f"(100 - block) * {UNITS_PER_TOKEN}L AS {name}"
            for name in SCHEMAS["accounts"].names[2:]
        )
        rows = spark.range(wallets, numPartitions=1).selectExpr(
            "string(id) AS address", f"explode({blocks}) AS block"
        )
        rows = rows.selectExpr("*", *balances)
        payments = rows.selectExpr(
            "address AS account", "block - 5 AS block", "1L AS amount"
        )
        taken_up.clear()
        job.apply(
            batch, job.prepare(payments, rows) if live_job is RewardSettlement else rows
        )
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(job.folder.path).rglob("part-*.parquet")
        )

    monkeypatch.setattr(Lookup, "narrow", counting)
    costs = []
    for wallets in (100, 1_000):
        job = live_job(spark, str(tmp_path / str(wallets)))
        before = rows_after(job, "history", wallets, "array(10L, 90L)")
        costs.append((rows_after(job, "late", 5, "array(87L)") - before, sum(taken_up)))
    assert costs[0] == costs[1] and max(costs[0]) <= 20


def test_the_number_of_buckets_follows_the_size_of_the_states(spark, awkward):
    def buckets(rows):
        accounts = spark.range(rows).selectExpr(
            *(f"id AS {name}" for name in SCHEMAS["accounts"].names)
        )
        return bucket_count(open_ledger(spark, awkward).with_tables(accounts=accounts))

    with configured(spark, {BUCKET_BYTES.key: 1_000}):
        assert [buckets(rows) for rows in (0, 200, 2_000, 20_000)] == [
            MIN_BUCKETS,
            20,
            200,
            MAX_BUCKETS,
        ]


@pytest.mark.parametrize(
    ("live_job", "table"),
    [(WalletStates, "wallets"), (LiveSupply, "standings"), (BalanceDrops, "landmarks")],
)
def test_a_large_ledger_gets_more_buckets_and_keeps_them(
    spark, tmp_path, live_job, table
):
    accounts = [
        (f"W{n}", block, (100 - block) * UNITS_PER_TOKEN, *[None] * 5)
        for block in (90, 10)
        for n in range(150)
    ]
    ledger = write_ledger(tmp_path / "ledger", accounts=accounts)
    job = getattr(streaming, live_job.name)
    with configured(
        spark,
        {
            BUCKET_BYTES.key: Folder(spark, f"{ledger}/accounts.parquet").size() // 12
            + 1
        },
    ):
        job(spark, ledger, str(tmp_path))
    assert len(getattr(live_job(spark, str(tmp_path)), table).partitions) == 12
    assert_matches_sql(job(spark, ledger, str(tmp_path)), job, ledger)


def test_only_rewards_that_may_be_copies_are_compared_in_full(spark, monkeypatch):
    compared = []

    def counting(rows):
        compared.append(rows.count())
        return rows.checkpoint()

    monkeypatch.setattr("blocktally.streaming.deliveries.checkpoint", counting)
    job = DistinctRewards(spark)
    job.apply("first", create_df(spark, rewards(*range(100), 7, 7), "rewards"))
    job.apply("second", create_df(spark, rewards(*range(98, 200)), "rewards"))
    assert compared == [1, 2]
    assert sorted(collect_tuples(job.rewards.read())) == rewards(*range(200))
    assert collect_tuples(job.result().drop("day")) == [
        (204, 200, 200 * UNITS_PER_TOKEN, 4 * UNITS_PER_TOKEN)
    ]


def test_different_rewards_with_one_hash_are_both_kept(any_strategy):
    # Spark's hashes pass over nulls, so these two collide.
    one = (1, 0, "", "A", None, UNITS_PER_TOKEN)
    other = (1, 0, None, "", "A", UNITS_PER_TOKEN)
    job = DistinctRewards(any_strategy)
    job.apply("first", create_df(any_strategy, [one], "rewards"))
    job.apply("second", create_df(any_strategy, [other, one, *rewards(5)], "rewards"))
    assert Counter(collect_tuples(job.rewards.read())) == Counter(
        [one, other, *rewards(5)]
    )
    assert collect_tuples(job.result().drop("day")) == [
        (4, 3, 3 * UNITS_PER_TOKEN, UNITS_PER_TOKEN)
    ]


@pytest.mark.parametrize("broadcast_bytes", [-1, 64, 128, BROADCAST_BYTES.default])
def test_copies_with_nulls_are_tallied_alike_however_much_can_be_broadcast(
    split, broadcast_bytes
):
    blank = (None, 0, None, None, None, 5)
    empty = (None, 0, "", "", "", 5)
    huge = (1, DAY_SECONDS, "", "A", "g", HUGE_AMOUNT)
    no_amount = (1, 2 * DAY_SECONDS, "", "A", "g", None)
    lone = (1, 3 * DAY_SECONDS, "", "A", "g", None)
    batches = [
        [blank, blank, huge, no_amount],
        [],
        [blank, empty, huge, huge, no_amount, lone],
    ]
    job = DistinctRewards(split)
    with configured(split, {BROADCAST_BYTES.key: broadcast_bytes}):
        for number, rows in enumerate(batches):
            job.apply(str(number), create_df(split, rows, "rewards"))
    assert Counter(collect_tuples(job.rewards.read())) == Counter(
        [blank, empty, huge, no_amount, lone]
    )
    assert collect_tuples(job.result().orderBy("day").drop("day")) == [
        (4, 2, 10, 10),
        (3, 1, HUGE_AMOUNT, 2 * HUGE_AMOUNT),
        (2, 1, 0, None),
        (1, 1, None, None),
    ]


def test_a_file_holds_each_address_of_a_large_network_once(spark, tmp_path):
    # Made-up addresses, 32 random bytes each.
    gateways = [sha256(str(n).encode()).hexdigest() for n in range(40_000)]
    paid = [
        (block, 0, "", "A", gateway, amount)
        for block in range(3)
        for gateway in gateways
        for amount in (1, 2)
    ]
    ledger = write_ledger(tmp_path / "ledger", rewards=paid)
    DistinctRewards(spark, str(tmp_path)).backfill(ledger, batches=1)
    for table in ("history", "rewards"):
        files = (tmp_path / DistinctRewards.name / table).rglob("part-*")
        assert (
            32 * len(gateways)
            < max(file.stat().st_size for file in files)
            < 2 * 32 * len(gateways)
        )
