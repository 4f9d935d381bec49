"""Audit trail and account lookups: normalization, the newest-events page,
activity rollups, failed logins, login-name resolution and credential scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillbook import settings
from tillbook.functions.clock import local_date
from tillbook.functions.text import fold_ascii, is_hashed_credential, unicode_trim
from tillbook.operators.numbering import consecutive_rank, prefix_sums
from tillbook.operators.ordering import global_position

AUDIT_COLUMNS = ["id", "user_id", "username", "role", "action", "entity", "entity_id", "details",
                 "created_at"]


def _system_if_blank(col: str):
    t = unicode_trim(col)
    return F.when(t.isNull() | (t == ""), F.lit("system")).otherwise(t)


def normalize_audit(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per event id, with blank actor, role and entity read as
    ``system``, non-positive user ids cleared, a missing action read as
    ``UNKNOWN`` and whitespace-only actions dropped."""
    if dedupe:
        events = events.dropDuplicates(["id"])
    raw_action = F.col("action")
    trimmed = unicode_trim(raw_action)
    keep = raw_action.isNull() | (raw_action == "") | (trimmed != "")
    action = F.when(raw_action.isNull() | (raw_action == ""), F.lit("UNKNOWN")).otherwise(trimmed)
    return (events.where(keep)
            .select("id", F.when(F.col("user_id") > 0, F.col("user_id")).alias("user_id"),
                    _system_if_blank("username").alias("username"),
                    _system_if_blank("role").alias("role"),
                    action.alias("action"),
                    _system_if_blank("entity").alias("entity"),
                    "entity_id", "details", "created_at"))


def audit_limit(limit) -> int:
    """Page size: a whole number > 0 capped at the maximum, else the default."""
    if isinstance(limit, bool):
        return settings.AUDIT_PAGE_DEFAULT
    try:
        value = float(limit)
    except (TypeError, ValueError):
        return settings.AUDIT_PAGE_DEFAULT
    if value != value or value <= 0 or value != int(value):
        return settings.AUDIT_PAGE_DEFAULT
    return min(int(value), settings.AUDIT_PAGE_MAX)


def newest_distinct_ids(events: DataFrame, n: int) -> DataFrame:
    """The ``n`` highest distinct ids (fewer if the table has fewer).

    Copies share an id, so the page cannot simply take the top rows.
    Instead of deduplicating every id, only ids above a threshold are
    deduplicated; the window below the highest id starts at ``2 n`` and
    widens fourfold until it holds ``n`` distinct ids or the whole table.
    Each step is a range filter that Parquet statistics can prune."""
    bounds = events.agg(F.max("id").alias("hi"), F.min("id").alias("lo")).first()
    if bounds["hi"] is None:
        return events.select("id").where(F.lit(False))
    hi, lo = bounds["hi"], bounds["lo"]
    width = 2 * n
    while True:
        floor = hi - width
        ids = events.where(F.col("id") > floor).select("id").distinct()
        if floor < lo or ids.count() >= n:
            return ids.orderBy(F.col("id").desc()).limit(n)
        width *= 4


def audit_tail(events: DataFrame, limit=settings.AUDIT_PAGE_DEFAULT) -> DataFrame:
    """Newest events by id, as stored; copies of an id count once.  Full rows
    are fetched for the page's ids alone (at most the page maximum, so that
    side is bounded for the broadcast)."""
    n = audit_limit(limit)
    top_ids = newest_distinct_ids(events.select("id"), n)
    page = events.join(F.broadcast(top_ids), "id", "left_semi").dropDuplicates(["id"])
    return consecutive_rank(page.withColumn("__neg", -F.col("id")), "__neg", "position") \
        .select(F.col("position").cast("int").alias("position"), *AUDIT_COLUMNS)


def audit_activity_summary(events: DataFrame, tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """Normalized events per local day, action and entity, with the number
    of distinct acting users."""
    norm = normalize_audit(events)
    return (norm.groupBy(local_date("created_at", tz).alias("local_date"), "action", "entity")
            .agg(F.count(F.lit(1)).cast("bigint").alias("event_count"),
                 F.countDistinct("user_id").cast("bigint").alias("actor_count")))


def failed_login_report(events: DataFrame, tz: str = settings.SHOP_TIME_ZONE) -> DataFrame:
    """Failed logins per local day and attempted (trimmed) username."""
    failed = (events.where(unicode_trim("action") == "LOGIN_FAILED")
              .dropDuplicates(["id"]))
    return (failed.groupBy(local_date("created_at", tz).alias("local_date"),
                           _system_if_blank("username").alias("username"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("attempts"),
                 F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")))


def match_usernames(events: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct trimmed login names of the audit log resolved to the lowest
    user id whose name equals it after folding ASCII letters only."""
    names = (events.select(unicode_trim("username").alias("name"))
             .where(F.col("name").isNotNull() & (F.col("name") != "")).distinct()
             .withColumn("folded", fold_ascii("name")))
    accounts = (users.select(fold_ascii("username").alias("folded"), "id")
                .groupBy("folded").agg(F.min("id").alias("user_id")))
    return names.join(accounts, "folded", "left").select("name", "user_id")


def user_directory(users: DataFrame) -> DataFrame:
    """Accounts in id order, without the credential."""
    return consecutive_rank(users.select("id", "username", "role", "created_at"), "id",
                            "position").select("position", "id", "username", "role", "created_at")


def legacy_credential_scan(users: DataFrame) -> DataFrame:
    """Users whose stored credential is not in hashed form (null and empty
    included); the credential itself is not returned."""
    return users.where(~is_hashed_credential("password")).select("id", "username")


CHANGE_EVENT_COLUMNS = ["source", "seq", "created_at", "actor_id", "actor_role", "action",
                        "entity", "entity_id", "details"]


def change_events(changes: list[DataFrame], users: DataFrame, audit: DataFrame) -> DataFrame:
    """Audit rows for accepted changes.

    ``changes`` hold :data:`CHANGE_EVENT_COLUMNS` (``source`` orders the
    change kinds that share a request time).  The actor's current username
    and the request's role are recorded (``system`` when unknown), ids
    continue after the audit table's highest id in request-time order, and
    the rows are normalized like any other event."""
    from tillbook.operators.ledger import high_water
    from tillbook.operators.ordering import global_position
    events = changes[0].select(*CHANGE_EVENT_COLUMNS)
    for c in changes[1:]:
        events = events.unionByName(c.select(*CHANGE_EVENT_COLUMNS))
    names = users.select(F.col("id").alias("actor_id"), F.col("username").alias("actor_name"))
    ordered = global_position(events.join(names, "actor_id", "left"),
                              ["created_at", "source", "seq"], "position")
    rows = ordered.select(
        (high_water(audit) + F.col("position")).alias("id"),
        F.col("actor_id").alias("user_id"),
        F.coalesce("actor_name", F.lit("system")).alias("username"),
        F.coalesce("actor_role", F.lit("system")).alias("role"),
        "action", "entity", F.col("entity_id").cast("string").alias("entity_id"), "details",
        "created_at")
    return normalize_audit(rows, dedupe=False)


def voided_sales_still_present(events: DataFrame, sales: DataFrame) -> DataFrame:
    """Audit events recording a deleted sale (``DELETE_SALE`` on ``sales``)
    whose sale id is still in the sales table: a void the ledger does not
    reflect.  Events are normalized first; entity ids that are not whole
    numbers cannot name a sale and are skipped."""
    deleted = (normalize_audit(events)
               .where((F.col("action") == "DELETE_SALE") & (F.col("entity") == "sales"))
               .select(F.col("id").alias("event_id"),
                       unicode_trim("entity_id").try_cast("bigint").alias("sale_id"),
                       F.col("created_at").alias("deleted_at"), "username"))
    present = sales.select(F.col("id").alias("sale_id"), "invoice_no")
    return (deleted.where(F.col("sale_id").isNotNull())
            .join(present, "sale_id", "inner")
            .select("event_id", "sale_id", "invoice_no", "deleted_at", "username"))


#: Sale ids that one task looks through for gaps.
GAP_BUCKET = 1 << 20


def missing_sales_without_void(sales: DataFrame, counters: DataFrame, events: DataFrame) -> DataFrame:
    """Runs of sale ids that were given out but are neither in the ledger nor
    named by a ``DELETE_SALE`` event: ``first_id``, ``last_id``, ``missing_count``.

    Ids that are accounted for end a run, so every run is the gap between two
    neighbours among them.  Neighbours are found inside buckets of ids; only
    each bucket's highest id is compared across buckets."""
    highest = sales.select("id").unionByName(counters.select(F.col("last_sale_id").alias("id"))).agg(
        F.coalesce(F.max("id"), F.lit(0)).alias("id"))
    digits = unicode_trim("entity_id")
    voided = (events.where((unicode_trim("action") == "DELETE_SALE") & digits.rlike("^[1-9][0-9]*$"))
              .select(digits.try_cast("bigint").alias("id")))
    end = highest.select(F.col("id") + 1)
    known = (sales.select("id").unionByName(voided).where((F.col("id") > 0) & (F.col("id") < end.scalar()))
             .unionByName(end.toDF("id")).distinct()
             .withColumn("bucket", F.floor(F.col("id") / GAP_BUCKET)))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (known.groupBy("bucket").agg(F.max("id").alias("top"))
              .select("bucket", F.coalesce(F.max("top").over(earlier), F.lit(0)).alias("before")))
    previous = F.coalesce(F.lag("id").over(Window.partitionBy("bucket").orderBy("id")), F.col("before"))
    return (known.join(before, "bucket").select((previous + 1).alias("first_id"), (F.col("id") - 1).alias("last_id"))
            .withColumn("missing_count", F.col("last_id") - F.col("first_id") + 1)
            .where("missing_count > 0"))


def user_sessions(events: DataFrame) -> DataFrame:
    """Each user's till sessions: from a login to the user's next logout or
    login, or to the end of the log, with the number of events and of new
    sales in between.

    Events get their place in the order of users and times.  A running count of
    logins numbers the sessions, and one of logouts tells what comes after a
    session's end; both are split over tasks, however busy a user is."""
    own = (events.where(F.col("user_id") > 0).dropDuplicates(["id"])
           .select("id", "user_id", "created_at", F.coalesce(unicode_trim("action"), F.lit("")).alias("action")))
    login, logout = F.col("action") == "LOGIN_SUCCESS", F.col("action") == "LOGOUT"
    placed = global_position(own, ["user_id", "created_at", "id"])
    numbered = prefix_sums(placed, ["user_id"], "position", {"session": login.cast("int")}, inclusive=True)
    inside = (prefix_sums(numbered.where("session > 0"), ["user_id", "session"], "position",
                          {"closed": logout.cast("int")}).where("closed = 0"))
    return (inside.groupBy("user_id", "session")
            .agg(F.max(F.when(login, F.col("id"))).alias("login_id"),
                 F.max(F.when(login, F.col("created_at"))).alias("started_at"),
                 F.max(F.when(logout, F.col("created_at"))).alias("logged_out_at"),
                 F.count_if(~login & ~logout).alias("event_count"),
                 F.count_if(F.col("action") == "CREATE_SALE").alias("sale_count"))
            .select("login_id", "user_id", "started_at", "logged_out_at", "event_count", "sale_count"))


def changes_after_final(events: DataFrame, sales: DataFrame) -> DataFrame:
    """Amendments and voids of sales that were final by then, with who finalized
    the sale first and whether it is still there.

    Each sale's first finalization is found by an aggregate, so a sale with very
    many events isn't sorted in one task."""
    digits = unicode_trim("entity_id")
    own = (events.dropDuplicates(["id"]).withColumn("action", unicode_trim("action"))
           .where(F.col("action").isin("FINALIZE_SALE", "UPDATE_SALE", "DELETE_SALE") & digits.rlike("^[1-9][0-9]*$"))
           .select("id", "user_id", "action", "created_at", digits.try_cast("bigint").alias("sale_id"))
           .where("sale_id IS NOT NULL"))
    first = (own.where("action = 'FINALIZE_SALE'").groupBy("sale_id")
             .agg(F.min(F.struct("created_at", "id", "user_id")).alias("final")))
    present = sales.select(F.col("id").alias("sale_id"), F.lit(True).alias("present"))
    return (own.where("action <> 'FINALIZE_SALE'").join(first, "sale_id")
            .where(F.struct("created_at", "id") > F.struct("final.created_at", "final.id"))
            .join(present, "sale_id", "left")
            .select(F.col("id").alias("event_id"), "sale_id", "action", "user_id", F.col("created_at").alias("changed_at"),
                    F.col("final.created_at").alias("finalized_at"), F.col("final.user_id").alias("finalized_by"),
                    F.coalesce("present", F.lit(False)).alias("still_present")))
