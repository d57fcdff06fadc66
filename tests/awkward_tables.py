"""Small input tables full of the edge cases that the schemas allow.

All people, addresses and malformed lines are synthetic. Values are drawn from short lists, so ties and collisions are
common. The data is also skewed: one donor, one committee and one voter each account for about a third of their table.
"""

import datetime
import random
from decimal import Decimal

from giftatlas.defaults import CONDUIT_ID
from giftatlas.sources.schemas import CONTRIBUTIONS_SCHEMA, SCHEMAS
from tests.helpers import box, ring

GIVEN_NAMES = [
    "JANE",
    "JAEN",
    "Jane",
    "JAN",
    "JO",
    "JOSÉ",
    "JOSE",
    "ANN MARIE",
    "A",
    "",
    " SAM",
    "K+M",
    "𝒜DA",
    "JO ",
]
SURNAMES = [
    "DOE",
    "Doe",
    "DOW",
    "ROE",
    "O'NEIL",
    "ONEIL",
    "VAN DYKE",
    "MUÑOZ",
    "MUNOZ",
    "LI",
    "",
    "DOE JR",
    "X+Y",
]
ZIPS = [f"0100{digit}" for digit in range(10)] + ["01001"] * 8
ZIPS += ["010011234", "01002-1234", "1001", "10011234", "", "K1A 0"]
COMMITTEES = (
    [f"C{number}" for number in range(1, 15)]
    + ["C1"] * 9
    + [CONDUIT_ID] * 6
    + ["c2", "", "C99"]
)
MEMOS = ["FOR (C1)", "FOR (C1)", "FOR (C2)", "PAC2020 (C3)", "C4 OR C5", "for c6"]
MEMOS += ["NO ID", "", "C77", "x" * 3000 + "C2"]
EMPLOYERS = [
    "ACME",
    "ACME",
    "acme ",
    "ACME, INC.",
    "BETA & CO",
    "RETIRED",
    " none",
    "",
    " ",
    "CAFÉ",
]
OCCUPATIONS = ["NURSE", "nurse ", "COOK, PART TIME", "", "WRITER/EDITOR"]
AMOUNTS = [
    "25",
    "25",
    "25",
    "50",
    "100.50",
    "200",
    "200.01",
    "0",
    "-25",
    "-50",
    "-2800",
]
AMOUNTS += ["2800", "1400", "0.10", "10000000"]
VOTER_HISTORIES = ["20181105 GE;GENERAL 2016", "2018 General Election;;UNDATED", ""]
VOTER_HISTORIES += ["GENERAL 2020 AND 1999;1850;x2021", "a,b"]
EDGE_CASE_DATES = [
    "02302020",
    "02292020",
    "02291900",
    "01011899",
    "1012020",
    "2020-01-01",
    "13012020",
    "01012020\n",
]
MALFORMED_VALUES = {
    "transaction_dt": EDGE_CASE_DATES,
    "transaction_amt": [
        "$50",
        "1,000",
        "1.234",
        "-0",
        "5.",
        ".5",
        "1e3",
        "9" * 16 + ".99",
        "9" * 17,
        " 5",
        "５",
    ],
    "sub_id": [
        "",
        "12a",
        "-5",
        "+5",
        "007",
        "9223372036854775807",
        "9223372036854775808",
        "0" * 30 + "1",
        "1.0",
    ],
    "file_num": ["", "x", "9" * 20],
    "name": ['"DOE, JANE', "DOE\\", "A|B"],
    "cmte_id": ["CMTE_ID", "cmte_id"],
}


def _build_geography_rows():
    zip_areas = {
        f"0100{index}": [[box(index * 10, 0, index * 10 + 10, 10)]]
        for index in range(1, 7)
    }
    zip_areas["01003"] = [
        [box(30, 0, 40, 10), box(32, 2, 38, 8)],
        [box(100, 100, 101, 101)],
    ]
    zip_areas |= {
        "01007": [[box(32, 2, 38, 8)]],
        "01008": None,
        "01009": [],
        "01000": [[box(200, 200, 201, 201)]],
    }
    districts = [
        ("3607", "36", "07", [[ring((12, 2), (30, 5), (12, 8))]]),
        ("3601", "36", "01", [[box(25, -5, 80, 15), box(31, 1, 39, 9)]]),
        ("3600", "36", "00", None),
        ("0107", "01", "07", [[box(99, 99, 102, 102)], [box(70, 10, 71, 11)]]),
        ("01ZZ", "01", "ZZ", []),
    ]
    return {
        "zip_areas": [
            {"zip_code": code, "zip_code_geom": geometry}
            for code, geometry in zip_areas.items()
        ],
        "districts": [
            dict(zip(SCHEMAS["districts"].names, district)) for district in districts
        ],
    }


def generate_edge_case_rows(seed=7):
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice
    people = [(pick(GIVEN_NAMES), pick(SURNAMES), pick(ZIPS)) for _ in range(70)]

    def random_person():
        given_name, surname, zip_code = (
            ("JANE", "DOE", "01001") if rng.random() < 1 / 3 else pick(people)
        )
        return (
            pick([given_name] * 12 + [pick(GIVEN_NAMES)]),
            surname,
            pick([zip_code] * 12 + [pick(ZIPS)]),
        )

    def inject_nulls(row, **required_fields):
        return {
            name: None if rng.random() < 0.05 else value for name, value in row.items()
        } | required_fields

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 30
        rng.shuffle(rows)
        return rows

    def random_date(cycle):
        offset = pick([rng.randrange(20), rng.randrange(200), rng.randrange(-40, 780)])
        return datetime.date(cycle - 1, 1, 1) + datetime.timedelta(offset)

    def random_timestamp():
        return datetime.datetime.combine(
            random_date(2020),
            datetime.time(pick([0, 12, 23]), 59),
            datetime.timezone.utc,
        )

    def make_contribution(sub_id, cycle):
        given_name, surname, zip_code = random_person()
        row = {
            "cmte_id": pick(COMMITTEES),
            "transaction_pgi": pick(["P2020", "P2020", "G2020", ""]),
            "name": surname
            + pick([", "] * 12 + [",", " ", ",  ", ", JR., "])
            + given_name
            + pick(["", "", " M", "\nM"]),
            "city": pick(["ELM", "OAK"]),
            "state": pick(["QJ", "qj ", "QK", ""]),
            "zip_code": zip_code,
            "employer": pick(EMPLOYERS),
            "occupation": pick(OCCUPATIONS),
            "transaction_dt": random_date(cycle),
            "transaction_amt": Decimal(pick(AMOUNTS)),
            "tran_id": pick(["", "T1", f"T{rng.randrange(300)}"]),
            "file_num": rng.randrange(4),
            "memo_text": pick(MEMOS),
        }
        return inject_nulls(row, sub_id=sub_id)

    def make_update(update_id):
        sub_id = pick([5, rng.randrange(1150, 1250)])
        is_deleted = rng.random() < 0.3
        row = {"sub_id": sub_id} if is_deleted else make_contribution(sub_id, 2020)
        return row | {
            "update_id": update_id,
            "issued_at": random_timestamp(),
            "is_deleted": is_deleted,
        }

    def make_filing_line(line_id):
        row = make_contribution(line_id, 2020)
        row["transaction_dt"] = row["transaction_dt"] and row[
            "transaction_dt"
        ].strftime("%m%d%Y")
        for name in rng.sample(sorted(MALFORMED_VALUES), pick([0, 1, 1, 2])):
            row[name] = pick(MALFORMED_VALUES[name])
        line = "|".join(
            "" if row.get(name) is None else str(row[name])
            for name in CONTRIBUTIONS_SCHEMA.names
        )
        variants = [line] * 15 + ["", line[:30], line + "|"]
        return {"line_id": line_id, "cycle": pick([2018, 2020]), "line": pick(variants)}

    def make_voter():
        row = {name: pick(["9", "10", "", "é"]) for name in SCHEMAS["voters"].names}
        row |= zip(("firstname", "lastname", "rzip5"), random_person())
        row |= {
            "enrollment": pick(["AMB", "AMB", "AMB", "VIO", "UNA"]),
            "status": pick(["ACTIVE", "ACTIVE", "active", "PURGED"]),
            "cd": pick(["7", "07", "1", "0", "70"]),
            "towncity": pick(["ELM", "OAK"]),
            "voterhistory": pick(VOTER_HISTORIES),
        }
        return inject_nulls(
            row,
            sboeid=(
                "V0"
                if row["lastname"] == "DOE" and rng.random() < 0.9
                else f"V{rng.randrange(300)}"
            ),
        )

    def make_contact():
        row = {name: pick(["9", "10", ""]) for name in SCHEMAS["contacts"].names}
        row |= zip(("firstname", "lastname", "zip"), random_person())
        row |= {
            "preferredemail": pick(
                [
                    "none",
                    "",
                    f"p{rng.randrange(90)}@x.example",
                    f" P{rng.randrange(90)}@X.example",
                ]
            ),
            "preferredphone": pick(
                [
                    "",
                    "555",
                    f"(000) 555-01{rng.randrange(10, 14)}",
                    f"00055501{rng.randrange(10, 14)} ",
                ]
            ),
            "address": pick(
                ["1 Elm St.", "1 ELM  ST", " 2 Café Rd #3", "--", "", "3_Oak"]
            ),
            "notes": pick(
                [
                    'said "no", twice',
                    "two\nlines",
                    "two\r\nlines",
                    "back\\slash",
                    " padded ",
                    "\\N",
                ]
            ),
        }
        return inject_nulls(row, vanid=str(rng.randrange(400)))

    def make_donation(receipt_id):
        given_name, surname, zip_code = pick([("JANE", "DOE", "01001"), *people[:25]])
        row = {
            "donor_first_name": given_name,
            "donor_last_name": surname,
            "donor_zip": zip_code,
            "donated_at": random_timestamp(),
        }
        return inject_nulls(
            row | {"amount": Decimal(pick(AMOUNTS))}, receipt_id=receipt_id
        )

    def make_committees():
        names = ["ALPHA", "alpha", "BETA, INC.", "", "ÉCLAIR", None]
        numbers = [1, 1, 2, *rng.choices(range(18), k=24)]
        return [{"cmte_id": f"C{number}", "cmte_nm": pick(names)} for number in numbers]

    def make_review(review_id):
        pair = {
            "sub_id": rng.randrange(-5, 60),
            "sboeid": pick(["V0", f"V{rng.randrange(20)}"]),
        }
        return pair | {"review_id": review_id, "same_person": pick([True, False, None])}

    return {
        **_build_geography_rows(),
        "contributions_2018": add_duplicates(
            [make_contribution(sub_id, 2018) for sub_id in range(400)]
        ),
        "contributions_2020": add_duplicates(
            [make_contribution(sub_id, 2020) for sub_id in range(1200)]
        ),
        "committees_2018": make_committees(),
        "committees_2020": make_committees(),
        "contribution_updates": add_duplicates(
            [make_update(update_id) for update_id in range(250)]
        ),
        "filing_lines": [make_filing_line(line_id) for line_id in range(600)],
        "voters": add_duplicates([make_voter() for _ in range(120)]),
        "contacts": add_duplicates([make_contact() for _ in range(150)]),
        "campaign_donations": add_duplicates(
            [make_donation(receipt_id) for receipt_id in range(80)]
        ),
        "match_reviews": [make_review(review_id) for review_id in range(100)],
    }
