"""Building blocks of the reference SQL that checks the jobs (DuckDB dialect).

The reference SQL restates each job's result directly over the line tables
``user_feed``, ``brand_feed`` and ``receipt_feed``, so a test can compare the
Spark job with an independent computation. These fragments restate the shared
steps: line validity, scalar paths, conversions and item unnesting.
"""

from __future__ import annotations

# A line is valid when, after dropping a leading byte-order mark, it holds
# exactly one JSON object or array with only white space around it.
_CLEAN = "CASE WHEN starts_with(payload, chr(65279)) THEN substr(payload, 2) ELSE payload END"
_VALID = (r"(regexp_matches(payload, '^[ \t\n\r]*[\[{]') AND CASE WHEN json_valid('[' || payload || ']') "
          r"THEN json_array_length('[' || payload || ']') = 1 ELSE false END)")


def staged(feed: str, table: str, extra: str = "") -> str:
    """CTE body: the staged lines of one feed, with ``is_valid`` and ``doc``."""
    return (f"SELECT '{feed}' AS feed, line_id, file_name, line_no{extra}, payload, {_VALID} AS is_valid, "
            f"CASE WHEN {_VALID} THEN CAST(payload AS JSON) END AS doc "
            f"FROM (SELECT line_id, file_name, line_no{extra}, {_CLEAN} AS payload FROM {table})")


STAGED_USERS = staged("users", "user_feed")
STAGED_BRANDS = staged("brands", "brand_feed")
STAGED_RECEIPTS = staged("receipts", "receipt_feed", ", arrived_at")


def scalar(doc: str, path: str, cap: bool = True) -> str:
    """SQL for the scalar at ``path`` as text: NULL for objects, arrays and (with ``cap``) long text."""
    text = f"CASE WHEN json_type({doc}, '{path}') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string({doc}, '{path}') END"
    return f"CASE WHEN length({text}) <= 4000 THEN {text} END" if cap else text


def fold(expr: str) -> str:
    return f"lower(rtrim({expr}))"


def whole(expr: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_matches(trim({expr}), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({expr}) AS {sql_type}) END"


def boolean(expr: str) -> str:
    return f"CASE lower({expr}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def decimal(expr: str, precision: int, scale: int) -> str:
    return f"TRY_CAST({expr} AS DECIMAL({precision}, {scale}))"


def exact_ts(expr: str) -> str:
    return f"epoch_ms({whole(expr, 'BIGINT')})"


def legacy_ts(expr: str) -> str:
    d = f"({whole(expr, 'BIGINT')} // 86400000)"
    return f"epoch_ms({d} * 86400000 + (((({d} * 3 + 5) // 10) * 10 + 1) // 3))"


# Paths of the fields each table reads, in DuckDB's path syntax.
USER_PATHS = {
    "user_oid": '$._id."$oid"', "active": "$.active", "created": '$.createdDate."$date"',
    "last_login": '$.lastLogin."$date"', "role": "$.role", "signup_source": "$.signUpSource", "state": "$.state",
}
BRAND_PATHS = {
    "brand_oid": '$._id."$oid"', "name": "$.name", "barcode": "$.barcode", "brand_code": "$.brandCode",
    "category": "$.category", "category_code": "$.categoryCode", "cpg_oid": '$.cpg."$id"."$oid"',
    "cpg_ref": '$.cpg."$ref"', "top_brand": "$.topBrand",
}

# Users as the users load returns them, before the surrogate id.
USERS = f"""users_raw AS (
  SELECT {', '.join(f"{scalar('doc', p)} AS {n}" for n, p in USER_PATHS.items())}
  FROM staged_users WHERE is_valid
), users_dated AS (
  SELECT user_oid, active, {exact_ts('created')} AS created_at, {exact_ts('last_login')} AS last_login_at,
         role, signup_source, state FROM users_raw
), users AS (
  SELECT m.user_oid, {boolean('m.active')} AS is_active, m.created_at, m.last_login_at, m.role, m.signup_source,
         m.state, lines
  FROM (SELECT min({{'user_oid': user_oid, 'active': active, 'created_at': created_at, 'last_login_at': last_login_at,
                    'role': role, 'signup_source': signup_source, 'state': state}}) AS m, count(*) AS lines
        FROM users_dated
        GROUP BY {fold('user_oid')}, {fold('active')}, created_at, last_login_at, {fold('role')},
                 {fold('signup_source')}, {fold('state')})
)"""

BRANDS = f"""brands_raw AS (
  SELECT {', '.join(f"{scalar('doc', p)} AS {n}" for n, p in BRAND_PATHS.items())}
  FROM staged_brands WHERE is_valid
), brands AS (
  SELECT m.brand_oid, m.name, m.barcode, m.brand_code, m.category, m.category_code, m.cpg_oid, m.cpg_ref,
         {boolean('m.top_brand')} AS is_top_brand, lines
  FROM (SELECT min({{'brand_oid': brand_oid, 'name': name, 'barcode': barcode, 'brand_code': brand_code,
                    'category': category, 'category_code': category_code, 'cpg_oid': cpg_oid,
                    'cpg_ref': cpg_ref, 'top_brand': top_brand}}) AS m, count(*) AS lines
        FROM brands_raw
        GROUP BY {', '.join(fold(n) for n in BRAND_PATHS)})
)"""

RECEIPTS = f"""receipts AS (
  SELECT line_id, file_name, arrived_at,
         {scalar('doc', '$._id."$oid"')} AS receipt_oid,
         {whole(scalar('doc', '$.bonusPointsEarned'), 'INTEGER')} AS bonus_points,
         {scalar('doc', '$.bonusPointsEarnedReason')} AS bonus_points_reason,
         {exact_ts(scalar('doc', '$.createDate."$date"'))} AS created_at,
         {exact_ts(scalar('doc', '$.dateScanned."$date"'))} AS scanned_at,
         {exact_ts(scalar('doc', '$.finishedDate."$date"'))} AS finished_at,
         {exact_ts(scalar('doc', '$.modifyDate."$date"'))} AS modified_at,
         {exact_ts(scalar('doc', '$.pointsAwardedDate."$date"'))} AS points_awarded_at,
         {exact_ts(scalar('doc', '$.purchaseDate."$date"'))} AS purchased_at,
         {decimal(scalar('doc', '$.pointsEarned'), 10, 4)} AS points_earned,
         {whole(scalar('doc', '$.purchasedItemCount'), 'INTEGER')} AS item_count,
         {scalar('doc', '$.rewardsReceiptStatus')} AS status,
         {decimal(scalar('doc', '$.totalSpent'), 10, 2)} AS total_spent,
         {scalar('doc', '$.userId')} AS user_oid,
         json_extract(doc, '$.rewardsReceiptItemList') AS item_list
  FROM staged_receipts WHERE is_valid
)"""

ITEMS = f"""item_lists AS (
  SELECT line_id, receipt_oid,
         CASE json_type(item_list) WHEN 'ARRAY' THEN json_extract(item_list, '$[*]')
                                   WHEN 'OBJECT' THEN [item_list] END AS elements
  FROM receipts
), item_elements AS (
  SELECT line_id, receipt_oid, unnest(elements) AS item, generate_subscripts(elements, 1) - 1 AS item_pos
  FROM item_lists WHERE len(elements) > 0
), items AS (
  SELECT line_id, receipt_oid, CAST(item_pos AS INTEGER) AS item_pos,
         {scalar('item', '$.barcode', False)} AS barcode,
         {scalar('item', '$.brandCode', False)} AS brand_code,
         {scalar('item', '$.description', False)} AS description,
         {decimal(scalar('item', '$.finalPrice', False), 10, 2)} AS final_price,
         {decimal(scalar('item', '$.itemPrice', False), 10, 2)} AS item_price,
         {whole(scalar('item', '$.quantityPurchased', False), 'INTEGER')} AS quantity,
         {scalar('item', '$.needsFetchReviewReason', False)} AS review_reason,
         substr({scalar('item', '$.userFlaggedBarcode', False)}, 1, 20) AS flagged_barcode
  FROM item_elements
)"""

# The latest version of every receipt; receipts without an id are all kept.
LATEST_RECEIPTS = f"""latest_receipts AS (
  SELECT *, count(*) OVER (PARTITION BY {fold('receipt_oid')}) AS deliveries FROM receipts
  QUALIFY receipt_oid IS NULL OR row_number() OVER (PARTITION BY {fold('receipt_oid')}
                                                    ORDER BY modified_at DESC NULLS LAST, arrived_at DESC, line_id DESC) = 1
)"""


def with_ctes(*parts: str) -> str:
    """``WITH`` clause of the staged feeds plus the given CTEs."""
    base = [f"staged_users AS ({STAGED_USERS})", f"staged_brands AS ({STAGED_BRANDS})",
            f"staged_receipts AS ({STAGED_RECEIPTS})"]
    return "WITH " + ",\n".join(base + list(parts)) + "\n"
