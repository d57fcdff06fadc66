"""Declared schemas of the input tables. Columns default to strings to preserve leading zeros in ZIP and area codes."""

import re

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY_TYPE = DecimalType(18, 2)

# Multipolygon nesting: polygons > closed rings (shell first, then holes) > vertices > [x, y].
GEOMETRY_TYPE = ArrayType(ArrayType(ArrayType(ArrayType(DoubleType()))))


def _build_schema(column_names: str, **column_types: DataType) -> StructType:
    return StructType(
        [
            StructField(name, column_types.get(name, StringType()))
            for name in column_names.split()
        ]
    )


CONTRIBUTIONS_SCHEMA = _build_schema(
    """cmte_id amndt_ind rpt_tp transaction_pgi image_num transaction_tp entity_tp name city state zip_code
    employer occupation transaction_dt transaction_amt other_id tran_id file_num memo_cd memo_text sub_id""",
    transaction_dt=DateType(),
    transaction_amt=MONEY_TYPE,
    file_num=LongType(),
    sub_id=LongType(),
)

_UPDATE_HEADER_SCHEMA = _build_schema(
    "update_id issued_at is_deleted",
    update_id=LongType(),
    issued_at=TimestampType(),
    is_deleted=BooleanType(),
)

SCHEMAS = {
    "contributions": CONTRIBUTIONS_SCHEMA,
    "contribution_updates": StructType(
        _UPDATE_HEADER_SCHEMA.fields + CONTRIBUTIONS_SCHEMA.fields
    ),
    "committees": _build_schema("cmte_id cmte_nm"),
    "districts": _build_schema(
        "geo_id state_fips_code district_fips_code district_geom",
        district_geom=GEOMETRY_TYPE,
    ),
    "zip_areas": _build_schema("zip_code zip_code_geom", zip_code_geom=GEOMETRY_TYPE),
    "voters": _build_schema(
        """sboeid lastname firstname rzip5 enrollment otherparty countycode ed ld towncity ward cd sd ad
        lastvoteddate prevyearvoted prevcounty prevaddress prevname countyvrnumber regdate vrsource idrequired
        idmet status reasoncode inact_date purge_date voterhistory"""
    ),
    "campaign_donations": _build_schema(
        "receipt_id donated_at donor_first_name donor_last_name donor_zip amount",
        receipt_id=LongType(),
        donated_at=TimestampType(),
        amount=MONEY_TYPE,
    ),
    "contacts": _build_schema(
        """vanid firstname lastname preferredemail preferredphone address city state zip zip4 countrycode
        votervanid support_candidate volunteer_ask donor monthlydonor countyname precinctname notes"""
    ),
    "filing_lines": _build_schema(
        "line_id cycle line", line_id=LongType(), cycle=IntegerType()
    ),
    "match_reviews": _build_schema(
        "review_id sub_id sboeid same_person",
        review_id=LongType(),
        sub_id=LongType(),
        same_person=BooleanType(),
    ),
}


def get_declared_schema(table: str) -> StructType:
    """Return a table's declared schema, ignoring any cycle suffix (``committees_2018`` maps to ``committees``)."""
    return SCHEMAS[re.sub(r"_[0-9]{4}$", "", table)]


def find_schema_mismatches(
    table: str, actual_schema: StructType, typed: bool = True
) -> list[str]:
    """Return an error message for each declared column that is missing or, if ``typed``, has the wrong type."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    mismatches = []
    for field in get_declared_schema(table):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            mismatches.append(f"{table}.{field.name} is missing")
        elif typed and actual_types[field.name] != expected_type:
            mismatches.append(
                f"{table}.{field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    return mismatches
