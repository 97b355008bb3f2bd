"""Small test ledgers. All addresses, names and amounts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from blocktally.functions.gateways import SECURITIES_GATEWAY
from blocktally.sources.schemas import SCHEMAS
from tests.support import arrow_table

UNITS_PER_TOKEN = 100_000_000
HUGE_AMOUNT = 9_000_000_000_000_000_000

# Edge cases for serialization and sorting: quotes, delimiters, line breaks, whitespace, and two
# characters that sort differently in UTF-8 and UTF-16.
EDGE_CASE_TEXTS = [
    "",
    " a ",
    'say "hi"',
    "a,b",
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "null",
    "#",
    "Ａ",
    "\U0001f600",
]


def write_ledger(ledger_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write each ledger table to Parquet and return the directory path. Omitted tables are written empty."""
    ledger_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema),
            ledger_dir / f"{name}.parquet",
            row_group_size=20_000,
        )
    return str(ledger_dir)


def make_h3_index(base_cell: int, digits: str) -> str:
    """Build a hex H3 index string from a base cell and digits, without validating it."""
    return f"{8 << 56 | len(digits) << 52 | base_cell << 45 | int(digits.ljust(15, '7'), 8):x}"


def january_date(day: int) -> date:
    """Return the date for a 1-based day offset into 2024. Values of 0 and below fall in December 2023."""
    return date(2024, 1, 1) + timedelta(days=day - 1)


def make_example_tables() -> dict[str, list[tuple]]:
    """Build a ledger of seven blocks over four days, with no blocks on the third day."""
    hours_by_height = {1: 0, 2: 8, 3: 16, 4: 24, 5: 36, 6: 78, 7: 90}
    payouts = [
        (1, "A", "g1", 1.0),
        (2, "A", "g1", 1.5),
        (2, "A", SECURITIES_GATEWAY, 0.5),
        (3, "B", "g2", 3.0),
        (3, "A", None, 0.25),
        (4, "A", "g9", 4.0),
        (5, "B", "g4", 6.0),
        (5, "A", "g2", 0.2),
    ]
    return {
        "blocks": [
            (height, datetime(2024, 1, 1) + timedelta(hours=hour))
            for height, hour in hours_by_height.items()
        ],
        "accounts": [
            ("A", 1, 9 * UNITS_PER_TOKEN, 99, 0, 0, 0, 0),
            (
                "A",
                2,
                5 * UNITS_PER_TOKEN,
                10,
                UNITS_PER_TOKEN,
                0,
                UNITS_PER_TOKEN // 2,
                0,
            ),
            (
                "A",
                3,
                2 * UNITS_PER_TOKEN,
                30,
                0,
                5 * UNITS_PER_TOKEN // 2,
                None,
                3 * UNITS_PER_TOKEN,
            ),
            ("A", 6, 12 * UNITS_PER_TOKEN, 0, 0, 0, 0, 0),
            ("B", 2, 0, 0, 0, 0, 0, 0),
            ("B", 5, 3 * UNITS_PER_TOKEN // 2, 0, 0, 0, 0, 0),
            ("C", 4, -UNITS_PER_TOKEN, -5, None, None, None, None),
        ],
        "rewards": [
            (
                block,
                1_704_067_200 + 3_600 * hours_by_height[block],
                f"t{block}",
                account,
                gateway,
                int(tokens * UNITS_PER_TOKEN),
            )
            for block, account, gateway, tokens in payouts
        ],
        "oracle_prices": [(2, 2 * UNITS_PER_TOKEN), (4, 5 * UNITS_PER_TOKEN // 2)],
        "gateway_inventory": [
            ("g1", "full", "A", "8928308280fffff", "8828308281fffff", "alpha", 2),
            ("g2", "light", "B", "89283082803ffff", "8828308281fffff", "bravo", 3),
            ("g3", "dataonly", "B", "89283082823ffff", "8828308283fffff", "charlie", 3),
            ("g4", "full", "A", None, None, "delta", None),
            ("g5", "full", "A", None, None, "echo", 1),
        ],
        "gateway_status": [
            ("g1", "online"),
            ("g2", "online"),
            ("g3", "offline"),
            ("g4", "offline"),
        ],
        "locations": [
            ("8928308280fffff", "Main St", "SF", "CA", "US"),
            ("89283082803ffff", None, "SF", "CA", "US"),
        ],
        "vars_inventory": [
            ("securities_percent", "0.34"),
            ("consensus_percent", "0.06"),
            ("poc_challengers_percent", "0.1"),
            ("election_mode", "fast"),
        ],
        "report_windows": [
            (1, january_date(2), None),
            (2, january_date(1), 2),
            (3, january_date(3), 1),
            (4, january_date(5), 1),
        ],
        "reward_requests": [
            (1, "A", january_date(2), january_date(1), None),
            (2, "B", january_date(1), january_date(4), "CSV"),
            (3, "A", january_date(1), january_date(2), "xlsx"),
        ],
        "balance_requests": [
            (1, "A", [january_date(5), january_date(2), january_date(3)], "Json"),
            (2, "C", [january_date(2), january_date(2)], "csv"),
            (3, "A", [january_date(2)], "csv "),
        ],
    }


def make_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate about seven weeks of data across a year boundary, with frequent data quality issues of every kind."""
    rng = random.Random(seed)
    blocks = _make_dirty_blocks(rng)
    max_height = blocks[-1][0]
    wallets = ["busy"] * 8 + ["Busy", *EDGE_CASE_TEXTS, *(f"w{i}" for i in range(12))]
    gateways = [f"g{i}" for i in range(36)] + EDGE_CASE_TEXTS
    inventory = _make_dirty_inventory(rng, gateways[3:], wallets, max_height)

    def random_date() -> date:
        return january_date(rng.randint(-16, 48))

    def random_format() -> str | None:
        return rng.choice(
            [None, "json", "JSON", "csv", "cSv", "csv", "csv ", "", "jſon", "json\n"]
        )

    return {
        "blocks": blocks,
        "accounts": _make_dirty_states(rng, wallets, max_height),
        "rewards": _make_dirty_rewards(rng, blocks, wallets, gateways[:-2]),
        "oracle_prices": [
            (
                rng.randrange(20, max_height, 9),
                rng.choice([3, 5, 5, 8]) * UNITS_PER_TOKEN // 7,
            )
            for _ in range(40)
        ],
        "gateway_inventory": inventory,
        "gateway_status": [
            (
                rng.choice(gateways),
                rng.choice(
                    ["online"] * 4 + ["offline"] * 3 + ["Online", "online ", None]
                ),
            )
            for _ in range(70)
        ],
        "locations": [
            (
                location,
                rng.choice([None, *EDGE_CASE_TEXTS]),
                *(rng.choice([None, "", "X", "X"]) for _ in range(3)),
            )
            for location in sorted({row[3] for row in inventory} - {None})[::2]
        ],
        "vars_inventory": [
            ("securities_percent", "1.25e-1"),
            ("Securities_Percent", "0.9"),
            ("consensus_percent", ".07"),
            ("poc_challengers_percent", "0"),
            ("notice", None),
        ],
        "report_windows": [
            (n, random_date(), rng.choice([None, 0, 1, -1, 2, -9, 400]))
            for n in range(40, 0, -1)
        ],
        "reward_requests": [
            (n, rng.choice(wallets), random_date(), random_date(), random_format())
            for n in range(60)
        ],
        "balance_requests": [
            (
                n,
                rng.choice(wallets),
                [random_date() for _ in range(n % 5)] * 2 + [None] * (n % 2),
                random_format(),
            )
            for n in range(60)
        ],
    }


def _make_dirty_blocks(rng: random.Random) -> list[tuple]:
    """Generate blocks with height gaps, chain halts, and tied, sub-second, midnight and out-of-order timestamps."""
    height = 2
    timestamp = datetime(2023, 12, 20)
    blocks = []
    for _ in range(300):
        height += rng.choice([1] * 8 + [2, 5])
        timestamp += timedelta(
            hours=rng.choice([0, 0, 3, 3, 3, 6, 6, 6, 12, -3] * 4 + [60, -30])
        )
        jitter = rng.choice(
            [timedelta()] * 30
            + [timedelta(microseconds=1), -timedelta(microseconds=1)] * 2
        )
        blocks.append(
            (
                height,
                timestamp + jitter + timedelta(days=rng.choice([0] * 70 + [9, -9])),
            )
        )
    return blocks


def _make_dirty_states(
    rng: random.Random, wallets: list[str], max_height: int
) -> list[tuple]:
    def random_balance() -> int | None:
        common_values = [
            None,
            0,
            -7,
            5 * UNITS_PER_TOKEN,
            10 * UNITS_PER_TOKEN,
            20 * UNITS_PER_TOKEN,
            rng.randrange(99 * UNITS_PER_TOKEN),
        ]
        return rng.choice(common_values * 9 + [HUGE_AMOUNT])

    keys = sorted(
        {(rng.choice(wallets[:-1]), rng.randint(0, max_height + 5)) for _ in range(500)}
    )
    states = [(*key, *(random_balance() for _ in range(6))) for key in keys]
    states += [
        ("debtor", block, balance, *[None] * 5)
        for block, balance in [(9, -HUGE_AMOUNT), (11, HUGE_AMOUNT), (99, -HUGE_AMOUNT)]
    ]
    return _add_duplicates(rng, states)


def _make_dirty_rewards(
    rng: random.Random, blocks: list[tuple], wallets: list[str], gateways: list[str]
) -> list[tuple]:
    epoch_by_height = {
        height: int(timestamp.replace(tzinfo=timezone.utc).timestamp())
        for height, timestamp in blocks
    }
    payees = {gateway: rng.choice(wallets) for gateway in gateways}
    rewards = []
    block_time = epoch_by_height[blocks[0][0]] - 999_999
    for block in range(blocks[-1][0] + 4):
        block_time = epoch_by_height.get(block, block_time)
        for gateway in rng.choices(
            [None, *[SECURITIES_GATEWAY] * 6, *gateways[: 60 - block // 12]],
            k=block % 7,
        ):
            if rng.random() < 0.015:
                payees[gateway] = rng.choice(wallets)
            amount = rng.choice(
                [
                    0,
                    -UNITS_PER_TOKEN,
                    UNITS_PER_TOKEN,
                    UNITS_PER_TOKEN,
                    UNITS_PER_TOKEN,
                    rng.randrange(UNITS_PER_TOKEN),
                ]
                * 5
                + [60 * UNITS_PER_TOKEN]
            )
            delay = rng.choice([0] * 12 + [1, 259_200])
            payee = payees.get(gateway) or rng.choice(wallets)
            rewards.append(
                (
                    block,
                    block_time + delay,
                    rng.choice(EDGE_CASE_TEXTS),
                    payee,
                    gateway,
                    amount,
                )
            )
    rewards += [(50, block_time - 2_000_000, "jackpot", "w0", "g7", HUGE_AMOUNT)] * 3
    return _add_duplicates(rng, rewards)


def _make_dirty_inventory(
    rng: random.Random, gateways: list[str], wallets: list[str], max_height: int
) -> list[tuple]:
    """Generate hotspots clustered around one H3 pentagon and one hexagon, with some truncated, invalid or uppercase indexes."""
    hotspots = []
    for address in [*gateways, SECURITIES_GATEWAY]:
        base_cell = rng.choice([14, 14, 20])
        digits = "000000" + rng.choice("0003") + rng.choice("000123456")
        digits += rng.choice(["0000", "2451", "5", "63"])
        cells = [
            rng.choice(
                [h3_index] * 9
                + [h3_index.upper(), h3_index[:-1], f"{h3_index}\n", None]
            )
            for h3_index in (
                make_h3_index(base_cell, digits),
                make_h3_index(base_cell, digits[:8]),
            )
        ]
        mode = rng.choice(["full", "full", "light", "dataonly", "Full", None])
        first_block = rng.choice(
            [
                None,
                0,
                5,
                5,
                rng.randint(0, max_height + 9),
                rng.randint(0, max_height + 9),
            ]
        )
        hotspots.append(
            (
                address,
                mode,
                rng.choice(wallets),
                *cells,
                rng.choice([None, *EDGE_CASE_TEXTS]),
                first_block,
            )
        )
    return hotspots


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows
