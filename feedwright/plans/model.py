"""The receipts model: four target tables and where their fields live in the feeds.

A :class:`TableSpec` is plain data. It drives extraction (path and type of each
field), the pre-write checks (required columns, declared widths, unique keys,
references) and the schema the table is stored with.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOL = BooleanType()
DATETIME = TimestampNTZType()
MONEY = DecimalType(10, 2)
POINTS = DecimalType(10, 4)


@dataclass(frozen=True)
class Field:
    """One target column read from a JSON path.

    ``width`` is the declared width that a value may not exceed (trailing
    spaces not counted); ``cut`` keeps only the first characters instead.
    ``max_chars`` caps document-level scalars (longer text reads as NULL);
    item fields are read without a cap. ``cast_checked`` says whether a value
    that fails to convert counts as a load violation.
    """

    name: str
    path: str | None
    type: DataType = TEXT
    required: bool = False
    width: int | None = None
    cut: int | None = None
    cast_checked: bool = True


@dataclass(frozen=True)
class TableSpec:
    name: str
    id_column: str
    fields: tuple[Field, ...]
    unique_keys: tuple[tuple[str, ...], ...] = ()
    parent: str | None = None
    parent_key: str | None = None
    max_chars: int | None = 4000

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> Field:
        return next(f for f in self.fields if f.name == name)

    @property
    def typed_fields(self) -> list[Field]:
        """Fields whose text is converted (everything but plain text)."""
        return [f for f in self.fields if f.path is not None and not isinstance(f.type, StringType)]

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.fields if f.required]

    @property
    def widths(self) -> dict[str, int]:
        return {f.name: f.width for f in self.fields if f.width}

    @property
    def schema(self) -> StructType:
        cols = [StructField(self.id_column, BIGINT, False)]
        cols += [StructField(f.name, f.type, True) for f in self.fields]
        return StructType(cols)


USERS = TableSpec(
    name="users",
    id_column="user_id",
    fields=(
        Field("user_oid", "$._id['$oid']", required=True, width=30),
        Field("is_active", "$.active", BOOL, required=True),
        Field("created_at", "$.createdDate['$date']", DATETIME, required=True, cast_checked=False),
        Field("last_login_at", "$.lastLogin['$date']", DATETIME, cast_checked=False),
        Field("role", "$.role", required=True, width=20),
        Field("signup_source", "$.signUpSource", width=20),
        Field("state", "$.state", width=10),
    ),
    unique_keys=(("user_oid",),),
)

BRANDS = TableSpec(
    name="brands",
    id_column="brand_id",
    fields=(
        Field("brand_oid", "$._id['$oid']", required=True, width=30),
        Field("name", "$.name", required=True, width=100),
        Field("barcode", "$.barcode", required=True, width=20),
        Field("brand_code", "$.brandCode", width=100),
        Field("category", "$.category", width=50),
        Field("category_code", "$.categoryCode", width=30),
        Field("cpg_oid", "$.cpg['$id']['$oid']", required=True, width=30),
        Field("cpg_ref", "$.cpg['$ref']", required=True, width=10),
        Field("is_top_brand", "$.topBrand", BOOL),
    ),
    unique_keys=(("brand_oid",), ("barcode", "brand_code")),
)

RECEIPTS = TableSpec(
    name="receipts",
    id_column="receipt_id",
    fields=(
        Field("receipt_oid", "$._id['$oid']", required=True, width=30),
        Field("bonus_points", "$.bonusPointsEarned", INT),
        Field("bonus_points_reason", "$.bonusPointsEarnedReason", width=500),
        Field("created_at", "$.createDate['$date']", DATETIME, required=True),
        Field("scanned_at", "$.dateScanned['$date']", DATETIME, required=True),
        Field("finished_at", "$.finishedDate['$date']", DATETIME),
        Field("modified_at", "$.modifyDate['$date']", DATETIME, required=True),
        Field("points_awarded_at", "$.pointsAwardedDate['$date']", DATETIME),
        Field("purchased_at", "$.purchaseDate['$date']", DATETIME),
        Field("points_earned", "$.pointsEarned", POINTS),
        Field("item_count", "$.purchasedItemCount", INT),
        Field("status", "$.rewardsReceiptStatus", required=True, width=10),
        Field("total_spent", "$.totalSpent", MONEY),
        Field("user_oid", "$.userId", required=True, width=30),
    ),
    unique_keys=(("receipt_oid",),),
)

# Path of the item list inside a receipt document.
ITEM_LIST_PATH = "$.rewardsReceiptItemList"

RECEIPT_ITEMS = TableSpec(
    name="receipt_items",
    id_column="receipt_item_id",
    fields=(
        Field("receipt_oid", None, required=True),
        Field("item_pos", None, INT),
        Field("barcode", "$.barcode", width=20),
        Field("brand_code", "$.brandCode", width=100),
        Field("description", "$.description"),
        Field("discounted_price", "$.discountedItemPrice", MONEY),
        Field("final_price", "$.finalPrice", MONEY),
        Field("item_price", "$.itemPrice", MONEY),
        Field("needs_review", "$.needsFetchReview", BOOL),
        Field("review_reason", "$.needsFetchReviewReason"),
        Field("original_text", "$.originalReceiptItemText"),
        Field("partner_item_id", "$.partnerItemId", INT),
        Field("quantity", "$.quantityPurchased", INT),
        Field("rewards_group", "$.rewardsGroup", cut=100),
        Field("rewards_partner_id", "$.rewardsProductPartnerId", cut=30),
        Field("prevent_gap_points", "$.preventTargetGapPoints", BOOL),
        Field("flagged_barcode", "$.userFlaggedBarcode", cut=20),
        Field("flagged_description", "$.userFlaggedDescription", cut=100),
        Field("flagged_new_item", "$.userFlaggedNewItem", BOOL),
        Field("flagged_price", "$.userFlaggedPrice", MONEY),
        Field("flagged_quantity", "$.userFlaggedQuantity", INT),
    ),
    unique_keys=(("receipt_oid", "item_pos"),),
    parent="receipts",
    parent_key="receipt_oid",
    max_chars=None,
)

SPECS = {s.name: s for s in (USERS, BRANDS, RECEIPTS, RECEIPT_ITEMS)}

# Parents before children: the order loads run in. Resets go the other way.
LOAD_ORDER = ("users", "brands", "receipts", "receipt_items")
