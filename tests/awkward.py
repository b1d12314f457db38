"""Small synthetic test tables with deliberately corrupted text.

Values are sampled from short lists to produce many ties, duplicates and hot keys: one rider, one
trip, one route, one upload and one minute each account for about a third of the rows.
"""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tripledger.schema import TRIP_COLUMNS

# Dates near a year boundary, a leap day, both New York DST changes, and the jobs' default cutoffs.
START_DATES = [
    datetime(2024, 2, 27),
    datetime(2024, 3, 9),
    datetime(2024, 11, 2),
    datetime(2024, 12, 14),
    datetime(2024, 12, 30),
    datetime(2025, 1, 30),
    datetime(2025, 3, 30),
    datetime(2025, 5, 30),
]
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)
INVALID_TIMESTAMPS = [
    *(None, "", "ontem", "02-30-2024 10:00", "03-10-2024 24:00", "03-10-2024 9:60"),
    *(
        "2024-03-10 2:30",
        "3/9/2024\t 7:05:59",
        "03-10-2024 7:05:60",
        " 03-10-2024 7:05",
    ),
    *(
        "03-10-2024 7:05\n",
        "03-10-2024 007:05",
        "03-10-0000 7:05",
        "03-10-2024 7:05 9:10",
    ),
]
DISTANCES = [
    *(
        None,
        "",
        " ",
        "NaN",
        "0",
        "-0.04",
        "-3.25",
        "0.05",
        ".5",
        "7.",
        "+2",
        " 4.45 ",
        "\t6\n",
    ),
    *("1.2e1", "15E-1", "12,5", "3 km", "4,45KM", "1.2,3", "١٢", "1_0", "999999999.94"),
    *("999999999.95", "250"),
]
CATEGORIES = [
    *(["Negocio"] * 6 + ["Pessoal"] * 4),
    *(
        None,
        "",
        "  ",
        " Negocio ",
        "Pessoal  ",
        "NEGOCIO",
        "Negócio",
        "Negocio\t",
        "\xa0Pessoal",
    ),
    *("Pes-soal", "Cortesia", "Reunião"),
]
PURPOSES = [
    *(["Reunião"] * 4 + [None] * 3 + ["Compras"] * 3),
    *(
        "",
        "   ",
        " Reunião ",
        "Reunia\u0303o",
        "REUNIÃO",
        "Reuniao",
        "ReuniÃ£o",
        "Negocio",
    ),
    *('disse "olá"; saiu\\', "linha\r\noutra\nmais\r", "🚕 táxi", "\uffee", "x" * 5000),
]
PLACE_NAMES = [
    *(
        "Aeroporto",
        "Centro",
        "Centro Sul",
        "Porto",
        "Porta",
        'Praça "Nova"; Doca',
        "São João",
    ),
    *("Rio", "Ré", "🚕 Ponto", "\uffee", "Centro", "Rua " + "Muito Comprida " * 8),
]
PLACE_NAME_VARIANTS = [
    *PLACE_NAMES,
    *(
        None,
        "",
        "  ",
        " centro ",
        "CENTRO",
        "Cnetro",
        "Aeroprto",
        "Sao Joao",
        "Portx",
        "R",
    ),
    *(
        "🚖 Ponto",
        "Avenida Sem Lista 12",
        "Rua Muita Compridaa " + "Muito Comprida " * 7,
    ),
]
HEADER = ";".join(TRIP_COLUMNS)
HEADERS = [
    *(
        HEADER,
        HEADER.upper() + "\r",
        "\ufeff" + HEADER,
        ";".join(reversed(TRIP_COLUMNS)),
    ),
    *(
        HEADER + ";extra",
        HEADER + ";Categoria",
        ";".join(TRIP_COLUMNS[1:]),
        HEADER + ";",
    ),
    *(
        ";".join(f'"{name}"' for name in TRIP_COLUMNS),
        '"' + HEADER,
        " " + HEADER,
        "",
        None,
    ),
]
FIELDS = [
    *["a", "", " b "] * 8,
    '""',
    '"c;d"',
    '"e""f"',
    '""""',
    "🚕",
    "\r",
    'g"h',
    '"i',
    '"j" ',
]
LEGACY_DAYS = [
    *(["2023-10-01", "2023-10-02", "2024-03-10"] * 4),
    *(
        None,
        "",
        "total",
        " 2023-10-1\t",
        "2023-10-02T08:00",
        "2023-10-02 x\ny",
        "2023",
        "2023-10",
    ),
    *(
        "2023-10 x",
        "10-02-2023",
        "2023-02-30",
        "+2023-10-01",
        "12023-10-01",
        "2023-10-011",
    ),
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    trips = [_random_trip(rng) for _ in range(900)]
    edits = [_random_edit(rng, edit_id) for edit_id in range(240)]
    legacy_days = [_random_office_day(rng) for _ in range(200)]
    return {
        "trips_raw": trips
        + rng.choices(trips, k=90)
        + _make_disconnected_trips(trips[0]),
        "trip_edits": edits + rng.choices(edits, k=30),
        "uploads": _random_uploads(rng),
        "upload_lines": _random_upload_lines(rng),
        "typed_trips": [_random_typed_trip(rng) for _ in range(150)],
        "legacy_days": legacy_days + legacy_days[:10],
        "places": _make_places(),
        "mileage_rates": [
            (1, "Negocio", date(2024, 3, 10), Decimal("0.955")),
            (3, "Negocio", date(2025, 1, 1), Decimal("1.005")),
            (2, "Negocio", date(2025, 1, 1), Decimal("999.999")),
            (4, " Pessoal", date(2020, 1, 1), Decimal("0.100")),
            (5, "", date(2020, 1, 1), Decimal("-0.125")),
            (6, "Cortesia", date(2040, 1, 1), Decimal("0.300")),
        ],
    }


def _hot(rng: random.Random, hot_value: object, other_value: object) -> object:
    return hot_value if rng.random() < 1 / 3 else other_value


def _random_timestamp_string(rng: random.Random, timestamp: datetime) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(INVALID_TIMESTAMPS)
    return (
        f"{timestamp:%m-%d-%Y} {timestamp.hour:0{rng.choice([1, 2])}d}:{timestamp:%M}"
    )


def _random_trip(rng: random.Random) -> dict:
    minutes = 30 * rng.randrange(144) + rng.choice([0, 0, 0, 1])
    start = _hot(
        rng, DST_GAP_TIME, rng.choice(START_DATES) + timedelta(minutes=minutes)
    )
    end = start + timedelta(
        minutes=rng.choice([-30, 0, 1, 30, 30, 30, 60, 60, 90, 5000])
    )
    places = rng.choice([PLACE_NAME_VARIANTS, ["Aeroporto", "Centro"]])
    route = _hot(rng, ("Aeroporto", "Centro"), rng.choices(places, k=2))
    return {
        "trip_id": _hot(rng, 0, rng.randrange(-50, 400)),
        "data_inicio": _random_timestamp_string(rng, start),
        "categoria": rng.choice(CATEGORIES),
        "local_inicio": route[0],
        "local_fim": route[1],
        "proposito": rng.choice(PURPOSES),
        "distancia": _hot(rng, rng.choice(DISTANCES), f"{rng.uniform(8, 12):.2f}"),
        "data_fim": _random_timestamp_string(rng, end),
        "rider_id": _hot(rng, 1, rng.choice([None, -1, *range(2, 9)])),
        "upload_id": _hot(rng, 1, rng.randrange(2, 200)),
        "loaded_at": start + timedelta(days=rng.choice([-1, 0, 0, 1, 3, 4, 40, 500])),
    }


def _make_disconnected_trips(model: dict) -> list[dict]:
    """Build trips with outlier dates that form a simple path disconnected from all other places."""
    days = ["01-01-2000 0:00", "12-31-2036 23:59"]
    return [
        dict(
            model,
            local_inicio=f"Ilha {n}",
            local_fim=f"Ilha {n + 1}",
            data_inicio=days[n % 2],
        )
        for n in range(12)
    ]


def _random_edit(rng: random.Random, edit_id: int) -> dict:
    kind = rng.choice(["insert", "update", "update", "delete", "DELETE"])
    return {
        **(dict.fromkeys(TRIP_COLUMNS) if kind == "delete" else _random_trip(rng)),
        "edit_id": edit_id,
        "trip_id": _hot(rng, 0, rng.randrange(330, 420)),
        "edited_at": DST_GAP_TIME + timedelta(hours=rng.randrange(4)),
        "edit_kind": kind,
    }


def _random_uploads(rng: random.Random) -> list[tuple]:
    return [
        (
            upload_id,
            rng.choice([None, "app", "mail"]),
            DST_GAP_TIME,
            rng.choice([None, 0, 3, 4]),
        )
        for upload_id in range(20, 230)
    ]


def _random_upload_lines(rng: random.Random) -> list[tuple]:
    lines = []
    for file_id, header in enumerate(HEADERS):
        if header is not None:
            lines.append((file_id, 1, header))
        for line_no in range(2, 150 if file_id == 0 else 25):
            fields = rng.choices(FIELDS, k=rng.choice([0, 1, 5, 6, 6, 6, 6, 7, 7]))
            lines.append(
                (file_id, line_no, ";".join(fields) + rng.choice(["", "", "\r"]))
            )
    return lines


def _random_typed_trip(rng: random.Random) -> dict:
    day = rng.choice([None, "", "2025-04-01", "2025-4-1", "2025-04-02", "no distances"])
    distances = [None, math.nan, math.inf, -math.inf]
    if day != "no distances":
        distances += [0.0, -0.25, 3.05, 19.85, rng.uniform(0, 19)]
    return _random_trip(rng) | {"dt_refe": day, "distancia": rng.choice(distances)}


def _random_office_day(rng: random.Random) -> tuple:
    def random_count() -> int | None:
        return rng.choice([*range(1, 30), 0, -1, None, 2**31 - 1, 2**31, 2**63 - 1])

    def random_distance() -> float | None:
        edge_cases = [
            None,
            math.nan,
            math.inf,
            -math.inf,
            -0.05,
            999999999.94,
            999999999.95,
            1e300,
        ]
        return rng.choice([*[3.05, 0.25, 7.0, 12.449] * 10, *edge_cases])

    metrics = (
        random_count(),
        random_count(),
        random_count(),
        random_distance(),
        random_distance(),
        random_distance(),
        random_count(),
        random_count(),
    )
    return (_hot(rng, 1, rng.randrange(2, 60)), rng.choice(LEGACY_DAYS), *metrics)


def _make_places() -> list[tuple]:
    """Build a hierarchy with a chain into a 3-node cycle, a self-loop, an orphan and two roots."""
    parents = [2, 3, 4, 5, 6, 7, 8, 6, 9, 99, None, 1, None]
    kinds = [
        "terminal",
        "office",
        "town",
        "home",
        None,
        "office",
        "town",
        *["home", None] * 3,
    ]
    return list(
        zip(range(1, len(parents) + 1), PLACE_NAMES, kinds, parents, strict=True)
    )
