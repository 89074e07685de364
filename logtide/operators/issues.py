"""Issue-tracker pages: ingestion, validation, cursors, pagination and reports.

Pages are API responses landed as rows ``(page_id, owner, repository, since,
page, per_page, fetched_at, body)``; ``body`` is normally a JSON array of issues.
Each issue element is validated against a fixed shape with a required user and an
optional pull request. Cursors are per-repository high-water marks of
``updated_at``; they never move back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions import parse_z_instant, ws_trim
from logtide.functions.json import END_MARK
from logtide.operators.balances import utc_date
from logtide.operators.common import allow_repeated_fields, evaluate_once, quarantine
from logtide.operators.scans import even_buckets, running_aggregates

DEFAULT_SINCE = "2025-01-01T00:00:00Z"
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
PAIR = ["owner", "repository"]
ISSUE = ["owner", "repository", "number"]

# Fields checked in this order; a rejected element is reported under the first
# field that is missing or invalid.
CHECK_ORDER = ("url", "html_url", "title", "created_at", "updated_at", "number", "state", "user",
               "user.url", "user.html_url", "user.id", "user.login", "pull_request")


# ---------------------------------------------------------------- ingestion

def _parsed_bodies(pages: DataFrame) -> DataFrame:
    """Pages with ``_a``: the body's elements as JSON texts, or null when the body is not a JSON array.

    Put into an array before a mark, a body is one whole value if the mark comes next. So one parse gives both."""
    wrapped = F.concat(F.lit("["), F.col("body"), F.lit(f',["{END_MARK}"]]'))
    parsed = evaluate_once(pages, {"_p": F.from_json(wrapped, "array<array<string>>")})
    whole = (F.size("_p") == 2) & (F.get(F.get("_p", F.lit(1)), F.lit(0)) == END_MARK)
    return parsed.withColumn("_a", F.when(whole, F.get("_p", F.lit(0)))).drop("_p")


def ingest_issue_pages(pages: DataFrame) -> DataFrame:
    """One row per issue element: ``page_id, owner, repository, position, issue,
    error``; a page whose body is not a JSON array gives one error row and an
    empty array gives none. One pass over the pages, one parse per body."""
    parsed = _parsed_bodies(pages.select("page_id", "owner", "repository", "body"))
    item = F.struct(F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("issue"),
                    F.lit(None).cast("string").alias("error"))
    good = F.transform(F.col("_a"), lambda x, i: F.struct(i.cast("int").alias("position"), x.alias("issue"),
                                                          F.lit(None).cast("string").alias("error")))
    bad = F.array(item.withField("error", F.lit("body is not a JSON array")))
    rows = parsed.select("page_id", "owner", "repository",
                         F.explode(F.when(F.col("_a").isNull(), bad).otherwise(good)).alias("_e"))
    return rows.select("page_id", "owner", "repository", "_e.position", "_e.issue", "_e.error")


def page_kinds(pages: DataFrame) -> DataFrame:
    """Pages with ``elements`` (array size, null when unreadable)."""
    return _parsed_bodies(pages).withColumn("elements", F.size("_a")).drop("_a") \
        .withColumn("elements", F.when(F.col("elements") >= 0, F.col("elements")))


# ---------------------------------------------------------------- validation

def _t(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _str(v: Column, path: str) -> Column:
    return F.when(_t(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def _int(v: Column, path: str, sql_type: str) -> Column:
    return F.when(_t(v, path).isin(*INTEGER_TYPES), F.try_variant_get(v, path, sql_type))


def validate_issue_elements(elements: DataFrame) -> DataFrame:
    """Typed fields of each element plus ``reason`` (first failed check, or null)."""
    allow_repeated_fields(elements.sparkSession)
    v = F.col("_v")
    pr_t = _t(v, "$.pull_request")
    fields = {
        "url": _str(v, "$.url"),
        "html_url": _str(v, "$.html_url"),
        "title": _str(v, "$.title"),
        "created_at": parse_z_instant(_str(v, "$.created_at")),
        "updated_at": parse_z_instant(_str(v, "$.updated_at")),
        "number": _int(v, "$.number", "int"),
        "state": _str(v, "$.state"),
        "user": F.coalesce(_t(v, "$.user").startswith("OBJECT"), F.lit(False)),
        "user_url": _str(v, "$.user.url"),
        "user_html_url": _str(v, "$.user.html_url"),
        "user_id": _int(v, "$.user.id", "bigint"),
        "user_login": _str(v, "$.user.login"),
        "pr_url": _str(v, "$.pull_request.url"),
        "pr_html_url": _str(v, "$.pull_request.html_url"),
    }
    parsed = evaluate_once(elements, {"_v": F.try_parse_json("issue")})
    staged = evaluate_once(parsed, {"_pr_t": pr_t, **{f"_f_{n}": c for n, c in fields.items()}})
    pr_ok = (F.col("_pr_t").isNull() | (F.col("_pr_t") == "VOID")
             | (F.coalesce(F.col("_pr_t").startswith("OBJECT"), F.lit(False))
                & F.col("_f_pr_url").isNotNull() & F.col("_f_pr_html_url").isNotNull()))
    checks = [
        ("url", F.col("_f_url").isNotNull()), ("html_url", F.col("_f_html_url").isNotNull()),
        ("title", F.col("_f_title").isNotNull()), ("created_at", F.col("_f_created_at").isNotNull()),
        ("updated_at", F.col("_f_updated_at").isNotNull()), ("number", F.col("_f_number").isNotNull()),
        ("state", F.col("_f_state").isNotNull()), ("user", F.col("_f_user")),
        ("user.url", F.col("_f_user_url").isNotNull()), ("user.html_url", F.col("_f_user_html_url").isNotNull()),
        ("user.id", F.col("_f_user_id").isNotNull()), ("user.login", F.col("_f_user_login").isNotNull()),
        ("pull_request", pr_ok),
    ]
    reason = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        reason = F.when(~ok, F.lit(name)).otherwise(reason)
    return staged.withColumn("reason", reason)


ISSUE_COLUMNS = ["page_id", "position", "owner", "repository", "number", "url", "title", "state",
                 "created_at", "updated_at", "user_url", "user_id", "user_login", "pr_url", "pr_html_url",
                 "error"]


def parse_issues(elements: DataFrame) -> DataFrame:
    """Typed issues with ``error`` null when accepted; rejected rows keep only their
    page, position and repository. Error rows of unreadable pages are skipped."""
    checked = validate_issue_elements(elements.filter(F.col("error").isNull()))
    ok = F.col("reason").isNull()

    def keep(name):
        return F.when(ok, F.col(f"_f_{name}")).alias(name)

    return checked.select(
        "page_id", "position", "owner", "repository", keep("number"), keep("url"), keep("title"),
        keep("state"), keep("created_at"), keep("updated_at"), keep("user_url"), keep("user_id"),
        keep("user_login"), keep("pr_url"), keep("pr_html_url"),
        F.when(~ok, F.concat(F.lit("invalid or missing "), F.col("reason"))).alias("error"))


def accepted_issues(issues: DataFrame) -> DataFrame:
    """Rows of :func:`parse_issues` that passed validation."""
    return issues.filter(F.col("error").isNull())


def issue_reject_reasons(elements: DataFrame) -> DataFrame:
    """Every element (and unreadable page) with ``reason``: a field name, ``ok`` or
    ``bad_page``."""
    bad = elements.filter(F.col("error").isNotNull()).withColumn("reason", F.lit("bad_page"))
    checked = validate_issue_elements(elements.filter(F.col("error").isNull())) \
        .withColumn("reason", F.coalesce("reason", F.lit("ok")))
    cols = ["page_id", "owner", "repository", "position", "issue", "reason"]
    return checked.select(*cols).unionByName(bad.select(*cols))


def issue_reject_summary(elements: DataFrame, folder: str | None = None) -> DataFrame:
    """Elements per first failing field, ``ok`` or ``bad_page``. Rejected ones are written with their page and reason to
    the quarantine table in ``folder``."""
    return quarantine(issue_reject_reasons(elements), folder).groupBy("reason").agg(F.count(F.lit(1)).alias("records"))


# ---------------------------------------------------------------- current state

def _version_order() -> Column:
    return F.struct("updated_at", "page_id", "position")


def current_issue_versions(issues: DataFrame) -> DataFrame:
    """Latest accepted version per issue (greatest ``updated_at``, then
    ``page_id``, then position), all typed fields kept."""
    fields = ["title", "state", "created_at", "updated_at", "user_login", "user_id", "pr_url"]
    return (accepted_issues(issues).groupBy(*ISSUE)
            .agg(F.max_by(F.struct(*fields), _version_order()).alias("_c"))
            .select(*ISSUE, *[F.col(f"_c.{f}").alias(f) for f in fields])
            .withColumn("is_pull_request", F.col("pr_url").isNotNull()).drop("pr_url"))


def current_issues(issues: DataFrame) -> DataFrame:
    """Latest accepted version per issue: the columns of the current-issue table."""
    return current_issue_versions(issues).select(
        *ISSUE, "title", "state", "created_at", "updated_at", "user_login", "is_pull_request")


def issue_state_counts(current: DataFrame) -> DataFrame:
    """Current issues and pull requests per repository and state."""
    return current.groupBy(*PAIR, "state", "is_pull_request").agg(F.count(F.lit(1)).alias("issues"))


# ---------------------------------------------------------------- cursors and starts

def stored_cursors(offsets: DataFrame) -> DataFrame:
    """Valid stored cursors: ``owner, repository, updated_at`` (copies collapse)."""
    return (offsets.select(*PAIR, parse_z_instant("updated_at").alias("updated_at"))
            .filter(F.col("updated_at").isNotNull())
            .groupBy(*PAIR).agg(F.max("updated_at").alias("updated_at")))


def source_starts(sources: DataFrame, offsets: DataFrame, since: str = DEFAULT_SINCE) -> DataFrame:
    """``owner, repository, start`` per followed pair: stored cursor, else the
    source's configured start, else ``since``. Pairs with only a stored cursor are
    included too."""
    configured = (sources.select(*PAIR, parse_z_instant("since_timestamp").alias("_cfg"))
                  .groupBy(*PAIR).agg(F.min("_cfg").alias("_cfg")))
    cursors = stored_cursors(offsets).withColumnRenamed("updated_at", "_cur")
    both = configured.join(cursors, PAIR, "full")
    return both.select(*PAIR, F.coalesce("_cur", "_cfg", F.to_timestamp(F.lit(since))).alias("start"))


def refused_repositories(sources: DataFrame) -> DataFrame:
    """``owner, repository`` of those for which every configured source has a batch size outside 1-100; null means 100."""
    allowed = F.coalesce("batch_size", F.lit(100)).between(1, 100)
    return sources.groupBy(*PAIR).agg(F.bool_or(allowed).alias("_allowed")).filter("NOT _allowed").select(*PAIR)


def issues_since(issues: DataFrame, starts: DataFrame, since: str = DEFAULT_SINCE) -> DataFrame:
    """Accepted issues updated at or after their repository's start (inclusive)."""
    default = F.to_timestamp(F.lit(since))
    joined = accepted_issues(issues).join(starts, PAIR, "left") \
        .withColumn("start", F.coalesce("start", default))
    return joined.filter(F.col("updated_at") >= F.col("start"))


def issue_cursors(issues: DataFrame, previous: DataFrame) -> DataFrame:
    """New high-water mark per pair: the greater of the previous cursor and the
    accepted issues' latest ``updated_at``; pairs without new issues keep theirs."""
    new = accepted_issues(issues).groupBy(*PAIR).agg(F.max("updated_at").alias("updated_at"))
    return new.unionByName(previous.select(*PAIR, "updated_at")) \
        .groupBy(*PAIR).agg(F.max("updated_at").alias("updated_at"))


def paginate_issues(increment: DataFrame, page_size: int = 100) -> DataFrame:
    """Number each repository's increment by ``(updated_at, number)`` and cut it into
    pages of ``page_size`` (1..100). The running count is taken in buckets of a bounded
    number of rows, so a repository with a large share of issues, or a burst of
    updates within a minute, is never numbered in one task."""
    if not isinstance(page_size, int) or not 1 <= page_size <= 100:
        raise ValueError(f"page_size must be within 1..100, got {page_size!r}")
    versions = increment.select(*ISSUE, "updated_at").dropDuplicates([*ISSUE, "updated_at"])
    numbered = running_aggregates(
        even_buckets(versions, PAIR, ["updated_at", "number"]), keys=PAIR, order=["updated_at", "number"],
        buckets=["bucket"], count="_n")
    return numbered.select(*ISSUE, "updated_at",
                           (F.floor((F.col("_n") - 1) / F.lit(page_size)) + 1).cast("int").alias("page"))


# ---------------------------------------------------------------- configuration

def validate_connector_config(sources: DataFrame) -> DataFrame:
    """Per source: effective batch size (null means 100; 1..100 allowed), parsed
    start (null means the default), non-empty owner/repository/topic."""
    bs = F.coalesce(F.col("batch_size"), F.lit(100))
    bs_ok = (bs >= 1) & (bs <= 100)
    since = parse_z_instant("since_timestamp")
    since_ok = F.col("since_timestamp").isNull() | since.isNotNull()

    def filled(c):
        return F.coalesce(F.length(ws_trim(c)) > 0, F.lit(False))

    problems = F.array(
        F.when(~bs_ok, F.concat(F.lit("batch size "), bs.cast("string"), F.lit(" outside 1-100"))),
        F.when(~since_ok, F.lit("start time is not an ISO-8601 instant")),
        F.when(~filled("owner"), F.lit("owner is empty")),
        F.when(~filled("repository"), F.lit("repository is empty")),
        F.when(~filled("topic"), F.lit("topic is empty")))
    msgs = F.array_compact(problems)
    return sources.select(
        "source_id", F.when(bs_ok, bs).cast("int").alias("batch_size"),
        F.when(since_ok, since).alias("since"), (F.size(msgs) == 0).alias("valid"),
        F.when(F.size(msgs) > 0, F.array_join(msgs, "; ")).alias("error"))


# ---------------------------------------------------------------- reports

def issue_close_latency(issues: DataFrame) -> DataFrame:
    """Per repository: issues seen closed, lower-median and maximum hours from
    creation to the first closed version. The median is exact: a bucketed running
    count finds the row at rank ceil(n/2) without sorting a repository in one task."""
    closed = accepted_issues(issues).filter(F.col("state") == "closed")
    first = (closed.groupBy(*ISSUE)
             .agg(F.min_by(F.struct("updated_at", "created_at"), _version_order()).alias("_f"))
             .select(*ISSUE, ((F.unix_micros("_f.updated_at") - F.unix_micros("_f.created_at"))
                              / F.lit(3_600_000_000.0)).alias("hours")))
    placed = even_buckets(first, PAIR, ["hours", "number"])
    stats = placed.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("closed"), F.max("hours").alias("max_hours"))
    ranked = running_aggregates(placed, keys=PAIR, order=["hours", "number"], buckets=["bucket"], count="_rank")
    median = ranked.join(stats, PAIR).filter(F.col("_rank") == F.ceil(F.col("closed") / F.lit(2))) \
        .select(*PAIR, F.col("hours").alias("median_hours"))
    return stats.join(median, PAIR).select(*PAIR, "closed", "median_hours", "max_hours")


def weekly_issue_activity(issues: DataFrame) -> DataFrame:
    """Per repository and ISO week (Monday, UTC): versions, issues touched, issues
    created that week."""
    versions = accepted_issues(issues).dropDuplicates([*ISSUE, "updated_at"])

    def monday(ts):
        d = utc_date(ts)
        return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))

    staged = versions.select(*ISSUE, monday("updated_at").alias("week"),
                             monday("created_at").alias("_cweek"))
    return (staged.groupBy(*PAIR, "week")
            .agg(F.count(F.lit(1)).alias("updates"), F.count_distinct("number").alias("issues"),
                 F.count_distinct(F.when(F.col("_cweek") == F.col("week"), F.col("number"))).alias("created")))


def issue_backlog_by_day(issues: DataFrame) -> DataFrame:
    """Per repository and UTC day, the open issues, open pull requests and closed ones at the end of the day.

    Days run from the repository's first update to the last update anywhere. Each issue's last version of a day
    counts until the day of its next one, so a day's numbers are running sums of the changes."""
    kinds = ("open_issues", "open_pull_requests", "closed")
    is_open, plain = F.col("state") == "open", F.col("pr_url").isNull()
    kind = F.when(is_open & plain, kinds[0]).when(is_open, kinds[1]).when(F.col("state") == "closed", kinds[2])
    ends = (accepted_issues(issues).withColumn("kind", kind).groupBy(*ISSUE, utc_date("updated_at").alias("day"))
            .agg(F.max_by(F.struct("kind"), _version_order())["kind"].alias("kind")))
    until = F.lead("day").over(Window.partitionBy(*ISSUE).orderBy("day"))
    changes = ends.withColumn("until", until).select(*PAIR, "kind", F.explode(F.array(
        F.struct("day", F.lit(1).alias("by")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("by")))).alias("c"))
    daily = changes.filter("c.day IS NOT NULL").groupBy(*PAIR, "c.day").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("c.by")).otherwise(0)).alias(k) for k in kinds])
    first = daily.groupBy(*PAIR).agg(F.min("day").alias("first"))
    last = daily.agg(F.max("day").alias("last"))  # one row
    days = first.join(F.broadcast(last)).select(*PAIR, F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.partitionBy(*PAIR).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(daily, [*PAIR, "day"], "left").select(
        *PAIR, "day", *[F.coalesce(F.sum(k).over(so_far), F.lit(0)).cast("bigint").alias(k) for k in kinds])


def top_issue_authors(current: DataFrame, n: int = 10) -> DataFrame:
    """Per repository the ``n`` authors with most current issues (ties by id).

    ``row_number() <= n`` lets Spark keep only the top rows per map task before
    the shuffle."""
    per = (current.groupBy(*PAIR, "user_id")
           .agg(F.count(F.lit(1)).alias("issues"), F.max_by("user_login", "number").alias("user_login")))
    w = Window.partitionBy(*PAIR).orderBy(F.col("issues").desc(), F.col("user_id").asc())
    return per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n) \
        .select(*PAIR, "rank", "user_id", "user_login", "issues")


def issue_update_churn(issues: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` issues with the most distinct update times."""
    per_version = accepted_issues(issues).select(*ISSUE, "updated_at").dropDuplicates([*ISSUE, "updated_at"])
    per = per_version.groupBy(*ISSUE).agg(F.count(F.lit(1)).alias("updates"),
                                          F.min("updated_at").alias("first_seen"),
                                          F.max("updated_at").alias("last_seen"))
    order = [F.col("updates").desc(), F.col("owner").asc(), F.col("repository").asc(), F.col("number").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *ISSUE, "updates", "first_seen", "last_seen")


def approx_distinct_issue_authors(issues: DataFrame) -> DataFrame:
    """Distinct authors per repository (estimate, exact for small repositories)."""
    from logtide.operators.sketches import approx_distinct
    return approx_distinct(accepted_issues(issues), PAIR, "user_id", "authors")


def page_fetch_audit(pages: DataFrame, elements: DataFrame) -> DataFrame:
    """Per repository: pages, empty and unreadable bodies, refetched pages (same
    ``since``, ``page`` and body as an earlier page), elements and rejected ones."""
    kinds = page_kinds(pages)
    body_hash = F.sha2(F.col("body"), 256)
    per_content = kinds.groupBy(*PAIR, "since", "page", body_hash.alias("_h")) \
        .agg(F.count(F.lit(1)).alias("_copies"))
    refetched = per_content.groupBy(*PAIR).agg(F.sum(F.col("_copies") - 1).alias("refetched"))
    counts = kinds.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum((F.col("elements") == 0).cast("int")).cast("bigint").alias("empty"),
        F.sum(F.col("elements").isNull().cast("int")).cast("bigint").alias("bad"),
        F.coalesce(F.sum("elements"), F.lit(0)).cast("bigint").alias("elements"))
    rejected = parse_issues(elements).filter(F.col("error").isNotNull()).groupBy(*PAIR) \
        .agg(F.count(F.lit(1)).alias("rejected"))
    return counts.join(refetched, PAIR, "left").join(rejected, PAIR, "left").select(
        *PAIR, "pages", "empty", "bad", F.coalesce("refetched", F.lit(0)).cast("bigint").alias("refetched"),
        "elements", F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"))


# ---------------------------------------------------------------- incremental loads

def fetch_day(pages: DataFrame) -> Column:
    """UTC day a page was fetched: the unit of a daily incremental run."""
    return utc_date("fetched_at")


def incremental_replay(pages: DataFrame, starts: DataFrame) -> DataFrame:
    """Kept issue versions of a day-by-day load, computed in one pass.

    A daily run keeps the accepted issues of that day's pages that are at or after
    its repository's cursor, then moves the cursor to the greatest ``updated_at``
    it kept. Because a kept issue is never below the cursor, the cursor before day
    d equals ``max(initial start, greatest accepted updated_at of days before d)``:
    a running maximum over days, computed per repository from one row per day."""
    elements = ingest_issue_pages(pages)
    days = pages.select("page_id", fetch_day(pages).alias("day"))
    issues = accepted_issues(parse_issues(elements)).join(days, "page_id")
    per_day = issues.groupBy(*PAIR, "day").agg(F.max("updated_at").alias("_m"))
    w = Window.partitionBy(*PAIR).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = per_day.select(*PAIR, "day", F.max("_m").over(w).alias("_prior"))
    default = F.to_timestamp(F.lit(DEFAULT_SINCE))
    return (issues.join(before, [*PAIR, "day"]).join(starts, PAIR, "left")
            .withColumn("start", F.greatest(F.coalesce("start", default), F.col("_prior")))
            .filter(F.col("updated_at") >= F.col("start")).drop("_prior"))


def incremental_issue_load(pages: DataFrame, starts: DataFrame) -> DataFrame:
    """Final current-issue table after loading the pages day by day."""
    kept = incremental_replay(pages, starts)
    return (kept.groupBy(*ISSUE).agg(F.max_by(F.struct("updated_at", "state"), _version_order()).alias("_c"))
            .select(*ISSUE, "_c.updated_at", "_c.state"))


def store_daily_loads(pages: DataFrame, starts: DataFrame, folder: str) -> DataFrame:
    """:func:`incremental_issue_load`, with what every daily run leaves behind stored in ``folder``.

    ``issues/day=D`` holds the current version of each issue that the run of day D loaded, and ``cursors/day=D`` the
    cursors that it moved. The state after a run is the latest row per issue or repository of the days
    up to it, so all runs together store each change once."""
    best = F.max_by(F.struct("updated_at", "state", "page_id", "position"), _version_order())
    changed = incremental_replay(pages, starts).groupBy(*ISSUE, "day").agg(best.alias("_c")).select(*ISSUE, "_c.*", "day")
    changed.write.partitionBy("day").parquet(f"{folder}/issues")
    loaded = pages.sparkSession.read.schema(changed.schema).parquet(f"{folder}/issues")
    loaded.groupBy(*PAIR, "day").agg(F.max("updated_at").alias("updated_at")).write.partitionBy("day").parquet(f"{folder}/cursors")
    return (loaded.groupBy(*ISSUE).agg(F.max_by(F.struct("updated_at", "state"), _version_order()).alias("_c"))
            .select(*ISSUE, "_c.updated_at", "_c.state"))


def load_increment(pages: DataFrame, starts: DataFrame, current: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """One run of the incremental load: keep the increment's accepted issues at or
    after each start, merge them into ``current`` (latest version wins) and return
    ``(new_current, new_cursors)``. Callers store both before the next run."""
    kept = issues_since(parse_issues(ingest_issue_pages(pages)), starts)
    cols = [*ISSUE, "updated_at", "state", "page_id", "position"]
    fresh = kept.select(*cols)
    merged = fresh if current is None else current.select(*cols).unionByName(fresh)
    new_current = (merged.groupBy(*ISSUE).agg(F.max_by(F.struct(*cols[3:]), _version_order()).alias("_c"))
                   .select(*ISSUE, *[F.col(f"_c.{c}").alias(c) for c in cols[3:]]))
    moved = kept.groupBy(*PAIR).agg(F.max("updated_at").alias("_m"))
    cursors = starts.join(moved, PAIR, "full").select(
        *PAIR, F.greatest(F.col("start"), F.col("_m")).alias("start"))
    return new_current, cursors


def run_increment(spark, pages: DataFrame, state_dir: str, run_id: int,
                  first_starts: DataFrame | None = None) -> tuple[str, str]:
    """One stored run of the incremental load.

    Reads the current-issue table and cursors stored by the previous run (under
    ``state_dir/current/run_id=N-1`` and ``state_dir/cursors/run_id=N-1``), or
    ``first_starts`` for the first run, loads ``pages`` with :func:`load_increment`
    and writes both tables for ``run_id`` as new folders (a replayed run rewrites
    its own folders only). Returns the two folders written."""
    base = state_dir.rstrip("/")
    previous = run_id - 1
    if previous >= 0:
        current = spark.read.parquet(f"{base}/current/run_id={previous}")
        starts = spark.read.parquet(f"{base}/cursors/run_id={previous}")
    else:
        if first_starts is None:
            raise ValueError("the first run needs first_starts")
        current, starts = None, first_starts
    new_current, cursors = load_increment(pages, starts, current)
    cur_path, cursor_path = f"{base}/current/run_id={run_id}", f"{base}/cursors/run_id={run_id}"
    new_current.write.mode("overwrite").parquet(cur_path)
    cursors.write.mode("overwrite").parquet(cursor_path)
    return cur_path, cursor_path
