"""Test that each reward gaming signal flags only the hotspots that exhibit it. All hotspots and rewards are synthetic."""

from __future__ import annotations

import random

import pytest

from blocktally.plans.models import reward_gaming_detection
from blocktally.plans.models.gaming import SIGNAL_WEIGHTS
from tests.ledgers import UNITS_PER_TOKEN, make_h3_index, write_ledger

DAYS = 60


@pytest.fixture(scope="module")
def scores(spark, tmp_path_factory):
    """Score forty honest hotspots and three gaming patterns in the same hex.

    The patterns are a co-located farm with correlated rewards ("farm"), an earnings
    outlier ("rich") and an offline hotspot that still earns rewards ("ghost").
    """
    rng = random.Random(0)
    owners = {f"honest{n}": f"owner{n // 2}" for n in range(40)} | {
        "rich": "rich",
        "ghost": "ghost",
    }
    cell_suffixes = {address: f"{n // 7}{n % 7}00" for n, address in enumerate(owners)}
    owners |= {f"farm{n}": "farmer" for n in range(5)}
    farm_daily_tokens = [rng.lognormvariate(0, 0.8) for _ in range(DAYS)]

    def generate_reward_amount(address: str, day: int) -> int:
        tokens = (
            farm_daily_tokens[day]
            if owners[address] == "farmer"
            else rng.lognormvariate(0, 0.5)
        )
        return int(UNITS_PER_TOKEN * (20 if address == "rich" else tokens))

    ledger_dir = write_ledger(
        tmp_path_factory.mktemp("gamed"),
        gateway_inventory=[
            (
                address,
                "full",
                owner,
                make_h3_index(20, "2" * 8 + cell_suffixes.get(address, "6666")),
                make_h3_index(20, "2" * 8),
                address,
                1,
            )
            for address, owner in owners.items()
        ],
        gateway_status=[
            (address, "offline" if address == "ghost" else "online")
            for address in owners
        ],
        rewards=[
            (
                day,
                day * 86_400,
                "",
                owner,
                address,
                generate_reward_amount(address, day),
            )
            for address, owner in owners.items()
            for day in range(DAYS)
        ],
    )
    return (
        reward_gaming_detection(spark, ledger_dir)
        .toPandas()
        .set_index(["subject", "address"])
    )


@pytest.mark.parametrize(
    ("sign", "culprits"),
    [
        ("stacked", "farm"),
        ("lockstep", "farm"),
        ("outlier", "rich"),
        ("ghost", "ghost"),
    ],
)
def test_signal_is_high_only_for_matching_hotspots(scores, sign, culprits):
    signal_scores = scores.loc["hotspot"][sign]
    is_gaming = signal_scores.index.str.startswith(culprits)
    assert (
        signal_scores[is_gaming].min() > 0.6 and signal_scores[~is_gaming].max() < 0.2
    )


def test_farm_owner_has_highest_score(scores):
    owner_scores = scores.loc["owner"]
    assert owner_scores.score.idxmax() == "farmer"
    assert owner_scores.hotspots.sum() == len(scores.loc["hotspot"])


def test_every_hotspot_gets_scores_between_0_and_1(spark, ledger):
    scores_pdf = reward_gaming_detection(spark, ledger).toPandas()
    assert (scores_pdf.subject == "hotspot").sum() == spark.read.parquet(
        f"{ledger}/gateway_inventory.parquet"
    ).count()
    assert all(
        scores_pdf[name].between(0, 1).all() for name in (*SIGNAL_WEIGHTS, "score")
    )
