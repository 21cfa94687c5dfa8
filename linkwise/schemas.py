"""Column layouts of the landed feed, conformed records and the master table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 fields of a customer record, in record order.
RECORD_FIELDS = [
    "id", "Userid", "SkinID", "username", "first_name", "last_name", "email",
    "gender", "ip_address", "RegDate", "RegIP", "LastIP", "DOB", "Postcode",
    "MobilePhone", "Landline", "Address1", "City", "County", "Country",
    "SelfExcludedUntil", "Status",
]

# Fields of a landed CSV line: the record fields, then the batch label.
LANDED_FIELDS = RECORD_FIELDS + ["batch"]

# Columns of the landed feed table: CSV fields plus two file facts.
FEED_COLUMNS = LANDED_FIELDS + ["source_file", "landed_at"]

# Record attributes carried into the master (everything after ``id``).
ATTRIBUTE_FIELDS = RECORD_FIELDS[1:]

# Integer-typed record fields; all other record fields stay text.
INTEGER_FIELDS = ("id", "Userid")

# First-seen snapshot columns of the master and the attribute each copies.
ORIGINAL_COLUMNS = [
    ("OriginalEmail", "email"),
    ("OriginalFirstname", "first_name"),
    ("OriginalLastname", "last_name"),
    ("OriginalRegDate", "RegDate"),
    ("OriginalDOB", "DOB"),
    ("OriginalPostcode", "Postcode"),
    ("OriginalMobilePhone", "MobilePhone"),
    ("OriginalAddress1", "Address1"),
    ("OriginalCity", "City"),
]

# Composite match keys of the master and the attributes each joins with '_'.
COMPOSITE_KEYS = [
    ("Firstname_Lastname_RegIP", ["first_name", "last_name", "RegIP"]),
    ("Firstname_Lastname_LastIP", ["first_name", "last_name", "LastIP"]),
    ("Firstname_Lastname_Username", ["first_name", "last_name", "username"]),
    ("Firstname_DOB_City", ["first_name", "DOB", "City"]),
    ("Firstname_Postcode", ["first_name", "Postcode"]),
    ("Firstname_Mobilephone", ["first_name", "MobilePhone"]),
    ("DOB_Postcode", ["DOB", "Postcode"]),
    ("Address1_Postcode", ["Address1", "Postcode"]),
    ("Firstname_Lastname_Address1_City", ["first_name", "last_name", "Address1", "City"]),
]

LINEAGE_COLUMNS = ["RelatedID", "EntityId"]
AUDIT_COLUMNS = ["Load_date", "LastModifiedDate", "CompareStatus"]

# The 45 master columns, then the load sequence that partitions the table.
MASTER_COLUMNS = (
    ["ID"]
    + ATTRIBUTE_FIELDS
    + LINEAGE_COLUMNS
    + [name for name, _ in ORIGINAL_COLUMNS]
    + [name for name, _ in COMPOSITE_KEYS]
    + AUDIT_COLUMNS
    + ["load_seq"]
)


def _field(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


# A landed CSV file is read as text: every one of its 23 fields is a string.
LANDED_SCHEMA = T.StructType([_field(c, T.StringType()) for c in LANDED_FIELDS])

# A conformed record: typed ids, the other fields unchanged, and the label.
RECORD_SCHEMA = T.StructType(
    [_field(c, T.IntegerType() if c in INTEGER_FIELDS else T.StringType()) for c in RECORD_FIELDS]
    + [_field("batch", T.StringType())]
)

STAGING_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [_field("load_seq", T.LongType())])


def _master_type(name: str) -> T.DataType:
    if name in ("ID", "RelatedID", "EntityId", "load_seq"):
        return T.LongType()
    if name == "Userid":
        return T.IntegerType()
    return T.StringType()


MASTER_SCHEMA = T.StructType([_field(c, _master_type(c)) for c in MASTER_COLUMNS])

LEDGER_SCHEMA = T.StructType(
    [_field("batch", T.StringType()), _field("load_seq", T.LongType()),
     _field("first_landed_at", T.TimestampType())]
)
