"""Schemas for the five input tables, the score file and validated feeds."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def columns_of_type(schema: StructType, *types: type[DataType]) -> list[str]:
    """Return the names of the columns matching any of the given types, in schema order."""
    return [field.name for field in schema if isinstance(field.dataType, types)]


CARDHOLDERS_SCHEMA = _build_schema(
    client_id=_TEXT,
    first_issue_date=_TIME,
    first_redeem_date=_TIME,
    age=_INT,
    gender=_TEXT,
)

PURCHASES_SCHEMA = _build_schema(
    client_id=_TEXT,
    transaction_id=_TEXT,
    transaction_datetime=_TIME,
    regular_points_received=_DOUBLE,
    express_points_received=_DOUBLE,
    regular_points_spent=_DOUBLE,
    express_points_spent=_DOUBLE,
    purchase_sum=_DOUBLE,
    store_id=_TEXT,
    product_id=_TEXT,
    product_quantity=_DOUBLE,
    trn_sum_from_iss=_DOUBLE,
    trn_sum_from_red=_DOUBLE,
)

PRODUCTS_SCHEMA = _build_schema(
    product_id=_TEXT,
    category=_TEXT,
    brand_id=_TEXT,
    description=_TEXT,
    list_price=_DOUBLE,
    pack_units=_INT,
    shelf_days=_INT,
    weight_grams=_INT,
    is_own_brand=_INT,
)

UPLIFT_TRAIN_SCHEMA = _build_schema(client_id=_TEXT, treatment_flg=_INT, target=_INT)
UPLIFT_TEST_SCHEMA = _build_schema(client_id=_TEXT)
SCORES_SCHEMA = _build_schema(client_id=_TEXT, uplift=_DOUBLE)

INPUT_SCHEMAS = {
    "cardholders": CARDHOLDERS_SCHEMA,
    "purchases": PURCHASES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "uplift_train": UPLIFT_TRAIN_SCHEMA,
    "uplift_test": UPLIFT_TEST_SCHEMA,
}

_LINEAGE_SCHEMA = _build_schema(line_id=LongType(), file_name=_TEXT)
DELIVERED_PURCHASES_SCHEMA = StructType([*_LINEAGE_SCHEMA, *PURCHASES_SCHEMA])
REJECTED_LINES_SCHEMA = StructType(
    [*_LINEAGE_SCHEMA, *_build_schema(reason=_TEXT, line_text=_TEXT)]
)

PURCHASE_ID_COLUMNS = tuple(columns_of_type(PURCHASES_SCHEMA, StringType))
PURCHASE_MEASURES = tuple(columns_of_type(PURCHASES_SCHEMA, DoubleType))
POINTS_COLUMNS = tuple(name for name in PURCHASE_MEASURES if "_points_" in name)
