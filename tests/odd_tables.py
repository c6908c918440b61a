"""Small test tables of edge-case rows. All names and data corruption are synthetic.

IDs are sparse and partly negative, row order is shuffled, and the data is skewed toward one name, concept, oid and file.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sectorwise.sources.tables import SCHEMAS

STOP_WORDS = ("a", "and", "of", "s", "the", "don't")

TRADES = {
    "Dairy": ("Dairy firms", "Farm", "Livestock"),
    "Poultry Co-op": ("Poultry firms", "Farm", "Livestock"),
    "Savings Bank": ("Bank firms", "Money", "Lending"),
    "Mutual Insurance": ("Insurers", "Money", "Risk"),
    "Teachers Union Chapter": ("Union bodies", "Members", "Labor"),
    "Software Sys": ("Software firms", "Code", "Programs"),
    "Café": ("Café firms", "Table", "Éating"),
}
PLACES = (
    "Aldervik",
    "Brannock",
    "Corvane",
    "Dunmorrow",
    "Eskelby",
    "Farnholt",
    "Gorsewyn",
    "Hallowmere",
)
NAME_SUFFIXES = (
    "",
    "",
    " Inc.",
    ", LLC",
    " Co.Ltd",
    " Assoc",
    " of the North",
    " Intl Group",
    " S.A.",
)
EDGE_CASE_NAMES = (
    None,
    "",
    " ",
    "None",
    "NA",
    "The And Of",
    "Éinc",
    "inc.x",
    "inc.inc.co",
    "the-group",
    "x",
    "商会",
    "Зорвел",
    'say "hi"',
    '"',
    "back\\slash\\",
    "tab\there",
    "two\nlines",
    "cr\rand\r\ncrlf",
    " padded ",
    "#hash",
    "no\xa0break",
    "Unheard Zzyzx",
    "Dairy Dairy Dairy Bank",
    " ".join(f"filler{n} dairy" for n in range(400)) + " Savings Bank",
)
EDGE_CASE_BODIES = (
    None,
    "",
    "null",
    "{}",
    "[]",
    '"text"',
    "company=x",
    "{'company':'x'}",
    '{"company":"cut',
    '{"company":7}',
    '{"company":null}',
    '{"company":["x"]}',
    '{"Company":"x"}',
    '[{"company":"x"}]',
    '{"company":"x"} trailing',
    '{"company":"x"}{"company":"y"}',
    '{"client":{"company":"x"}}',
    ' {"company" : "Dairy", "n": [1, {}]}\n',
)
EDGE_CASE_FIELDS = (
    "",
    "NULL",
    "#N/A N/A",
    '""',
    '"NA"',
    '"a ""b"" c"',
    '"tab\tinside"',
    'mid"quote',
    '"open',
    '"closed" early',
    "+7",
    "-7",
    " 7",
    "7.0",
    "9223372036854775808",
    "٧",
    "extra\tfield",
    "\N{REPLACEMENT CHARACTER}",
)
START_TIME = datetime(2025, 3, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _random_ids(rng: random.Random, count: int) -> list[int]:
    """Generate ascending IDs that start below zero and have occasional large gaps."""
    ids = [-40]
    while len(ids) < count:
        ids.append(ids[-1] + rng.choice([1] * 8 + [7, 20_000, 2**40]))
    return ids[:count]


def _assign_ids_and_shuffle(
    rng: random.Random, rows: list[dict], id_column: str = "row_id"
) -> list[dict]:
    rows_with_ids = [
        {**row, id_column: row_id}
        for row, row_id in zip(rows, _random_ids(rng, len(rows)))
    ]
    return rng.sample(rows_with_ids, len(rows_with_ids))


def random_organization(rng: random.Random) -> dict:
    place, trade = rng.choice(PLACES), rng.choice(list(TRADES))
    name = f"{place} {trade}{rng.choice(NAME_SUFFIXES)}"
    if rng.random() < 0.3:
        place, trade, name = (
            PLACES[0],
            "Teachers Union Chapter",
            "Aldervik Teachers Union",
        )
    typo_index = rng.randrange(len(name))
    name = rng.choice(
        [name] * 4
        + [
            name.upper(),
            name[:typo_index] + name[typo_index + 1 :],
            place,
            rng.choice(EDGE_CASE_NAMES),
        ]
    )
    concept_id = PLACES.index(place) * 10 + list(TRADES).index(trade)
    labels = [
        rng.choice(
            [label] * 30 + [None, "Uncoded", "uncoded", f"Rare {rng.randrange(9)}"]
        )
        for label in TRADES[rng.choice([trade] * 40 + list(TRADES))]
    ]
    return {
        "oid": rng.choice([1, rng.randrange(150), rng.randrange(150)]),
        "name": name,
        "name_org": name,
        "oc_id": rng.choice([concept_id] * 12 + [None] * 5 + [rng.randrange(90)]),
        **dict(zip(("business", "grp", "industry"), labels)),
    }


def _random_codings(rng: random.Random, organizations: list[dict]) -> list[dict]:
    return [
        {
            "oid": rng.choice([org["oid"]] * 20 + [None]),
            "category_level": rng.choice([level] * 20 + [level.lower(), None]),
            "category": org[label_column],
        }
        for org in organizations
        for level, label_column in (
            ("Business", "business"),
            ("Group", "grp"),
            ("Industry", "industry"),
        )
    ]


def _random_concepts(rng: random.Random) -> list[dict]:
    chain = {oc_id: oc_id + 1 for oc_id in range(37)}
    edge_case_merges = {
        37: None,
        40: 41,
        41: 42,
        42: 40,
        43: 42,
        44: 44,
        45: 44,
        46: 999,
        47: 46,
        48: 49,
        49: 48,
        None: 3,
    }
    merges = [
        *chain.items(),
        *edge_case_merges.items(),
        *[(oc_id, 0) for oc_id in range(50, 75)],
        (0, None),
        (0, 40),
        (37, 0),
    ]
    return [
        {
            "oc_id": oc_id,
            "merged_into": target,
            "name": rng.choice([*PLACES, None]),
            "canon_oid": rng.randrange(9),
        }
        for oc_id, target in merges
    ]


def make_raw_lines(rng: random.Random, table: str, rows: list[dict]) -> list[dict]:
    """Serialize rows as randomly corrupted TSV lines from interleaved files, one of which has no record start."""
    fields = [column.split()[0] for column in SCHEMAS[table].split(", ")][1:]
    lines = [
        ("big.tsv", b"oid\tname"),
        ("notes: 100%.tsv", b""),
        ("notes: 100%.tsv", b" \xe2\x82 no records"),
    ]
    for row in rows:
        values = ["" if row.get(field) is None else str(row[field]) for field in fields]
        if rng.random() < 0.3:
            values[rng.choice([1, 3, -2, -1])] = rng.choice(EDGE_CASE_FIELDS)
        record = "\t".join(values[: rng.choice([len(values)] * 9 + [3])]).encode()
        for noise in (
            b"\n",
            b"\n \xc2\xa0\t",
            b"\n\n",
            b"\xff",
            b"\xc3",
            b"\r",
            "\n٧\t".encode(),
        ):
            offset = rng.randrange(len(record) + 1)
            record = (
                record[:offset] + noise + record[offset:]
                if rng.random() < 0.03
                else record
            )
        file_name = rng.choice(["big.tsv", "big.tsv", "small.tsv"])
        lines += [(file_name, line) for line in record.split(b"\n")]
    return _assign_ids_and_shuffle(
        rng,
        [{"file_name": file_name, "line": line} for file_name, line in lines],
        "line_id",
    )


def _with_redeliveries(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.sample(rows, 10) + rows[:1] * 20
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _random_review(rng: random.Random) -> dict:
    true_org = random_organization(rng)
    other_org = random_organization(rng)
    model = rng.choice(["first", "first", "second", "silent"])
    return {
        **true_org,
        **{
            f"guess_{column}": rng.choice([true_org, true_org, other_org])[column]
            for column in ("business", "grp", "industry")
        },
        "model": model,
        "reviewed_at": START_TIME + timedelta(hours=rng.randrange(72)),
        "confidence": (
            None
            if model == "silent"
            else rng.choice([None, 0.0, 0.3, 0.7, 1.0, 1.5, -0.1, rng.random()])
        ),
    }


def build(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def make_organizations(count: int) -> list[dict]:
        edge_case_orgs = [
            random_organization(rng) | {"name": name, "name_org": name}
            for name in EDGE_CASE_NAMES
        ]
        return [random_organization(rng) for _ in range(count)] + edge_case_orgs

    existing_orgs = make_organizations(300)
    incoming_orgs = make_organizations(200)
    bodies = [
        json.dumps({"company": org["name"]}) for org in make_organizations(40)
    ] + list(EDGE_CASE_BODIES)
    requests = [
        {"sent_at": START_TIME + timedelta(hours=rng.randrange(72)), "body": body}
        for body in bodies
    ]
    unseen_orgs = [
        random_organization(rng) | {"name_org": name}
        for name in ("Qqq", "Dairyman", "Branock Savngs")
    ]
    return {
        "raw_org_lines": make_raw_lines(rng, "organizations", incoming_orgs),
        "raw_category_lines": make_raw_lines(
            rng, "org_categories", _random_codings(rng, incoming_orgs[:150])
        ),
        "raw_concept_lines": make_raw_lines(rng, "org_concepts", _random_concepts(rng)),
        "organizations": _assign_ids_and_shuffle(rng, existing_orgs),
        "org_categories": _assign_ids_and_shuffle(
            rng,
            _random_codings(rng, existing_orgs[:150])
            + [{"oid": 777, "category_level": "Group"}],
        ),
        "org_concepts": _assign_ids_and_shuffle(rng, _random_concepts(rng)),
        "labeled_orgs": _assign_ids_and_shuffle(rng, make_organizations(300)),
        "holdout_orgs": _assign_ids_and_shuffle(
            rng, make_organizations(80) + unseen_orgs
        ),
        "name_requests": _with_redeliveries(
            rng, _assign_ids_and_shuffle(rng, requests, "request_id")
        ),
        "reviewed_guesses": _with_redeliveries(
            rng,
            _assign_ids_and_shuffle(
                rng, [_random_review(rng) for _ in range(300)], "review_id"
            ),
        ),
        "stop_words": [{"word": word} for word in STOP_WORDS],
    }


def to_arrow(table: str, rows: list[dict]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    return pa.Table.from_pylist(
        rows,
        pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns]),
    )


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for table in SCHEMAS:
        pq.write_table(
            to_arrow(table, tables.get(table, [])), output_dir / f"{table}.parquet"
        )
    return str(output_dir)
