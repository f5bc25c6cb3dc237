"""Column lists and explicit schemas for the input tables. Schemas are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
DOUBLES = ArrayType(DOUBLE)


def schema_of(*schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema by concatenating `schemas` and appending the named `fields`."""
    base_fields = [field for schema in schemas for field in schema.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


BAR_KEY_SCHEMA = schema_of(symbol=STRING, date=DATE)
BAR_VALUES_SCHEMA = schema_of(
    open=DOUBLE, high=DOUBLE, low=DOUBLE, close=DOUBLE, volume=BIGINT
)

# The model features in their fixed order. The close comes first because it is also the label.
FEATURE_VALUES_SCHEMA = schema_of(
    close=DOUBLE,
    variation_pct=DOUBLE,
    sma_5=DOUBLE,
    sma_15=DOUBLE,
    sma_30=DOUBLE,
    ema_5=DOUBLE,
    ema_15=DOUBLE,
    ema_30=DOUBLE,
    rsi=DOUBLE,
    volume=BIGINT,
    vol_variation_pct=DOUBLE,
    vol_variation_pct_10=DOUBLE,
    day_of_week_num=INT,
    month_num=INT,
)

# A symbol's latest bar and the predicted close of the next bar.
FORECAST_SCHEMA = schema_of(BAR_KEY_SCHEMA, close=DOUBLE, predicted_close=DOUBLE)

FEATURES = tuple(FEATURE_VALUES_SCHEMA.names)
OHLCV = tuple(BAR_VALUES_SCHEMA.names)
PRICES = ("open", "high", "low", "close")
OTHER_PRICES = ("open", "high", "low")

# Status codes for extracting or cleaning a snapshot.
OK = 200
NOT_FOUND = 404
FAILED = 500

INPUT_TABLES = {
    "price_bars": schema_of(BAR_KEY_SCHEMA, BAR_VALUES_SCHEMA),
    "bar_updates": schema_of(
        BAR_KEY_SCHEMA, BAR_VALUES_SCHEMA, update_id=BIGINT, published_at=TIMESTAMP
    ),
    "trades": schema_of(
        trade_id=BIGINT,
        symbol=STRING,
        traded_at=TIMESTAMP,
        price=DOUBLE,
        quantity=BIGINT,
        reported_at=TIMESTAMP,
    ),
    "extract_requests": schema_of(
        request_id=BIGINT, symbol=STRING, requested_at=TIMESTAMP
    ),
    "landing_files": schema_of(
        upload_id=BIGINT, object_key=STRING, modified_at=TIMESTAMP, body=STRING
    ),
    "arrival_events": schema_of(event_id=BIGINT, sent_at=TIMESTAMP, payload=STRING),
}
