"""End-to-end search jobs: faceted search, multi-index search, document lookup and cohort export."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit

from cohortspark.functions.checksums import get_checksum
from cohortspark.model import Asset
from cohortspark.operators import clauses as q
from cohortspark.operators.access import (
    get_readable_snapshot_ids,
    filter_visible_documents,
    filter_visible_documents_per_member,
)
from cohortspark.operators.facets import term_counts, terms_facet_with_total
from cohortspark.operators.frames import (
    create_string_df,
    filter_unique_key_rows,
    union_all,
    union_labelled,
)
from cohortspark.operators.indexing import index_from_snapshot_table, put_and_delete
from cohortspark.operators.lookups import LookupKeys
from cohortspark.operators.search import SearchRequest, SearchResponse, search
from cohortspark.operators.snapshots import create_snapshots, search_snapshots
from cohortspark.plans.indexing.maintenance import PUT_FIELDS, SampleIndexJob
from cohortspark.plans.indexing.snapshots import SAMPLE_BUILDER
from cohortspark.plans.repository import (
    ANALYST,
    CUSTODIAN,
    GUEST,
    SAMPLE_MAPPING,
    Repository,
)
from cohortspark.session import run_concurrently
from cohortspark.sources.workspace import Workspace


def search_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    query: q.Clause | None = q.term("super_population", "NRV"),
    facet: str = "population",
    max_hits: int | None = None,
    index_path: str | None = None,
) -> DataFrame:
    """Run a search as a member and return the top hits, the total match count and a terms facet."""
    response = Repository(spark, data_dir, output_dir, index_path).search(
        member, SearchRequest(query), max_hits
    )
    hits = response.hits.selectExpr(
        "'hit' AS section_name", "row_no", "root_id AS item", "_score AS score"
    )
    counts = terms_facet_with_total(response.matches, facet).selectExpr(
        "if(row_no = 0, 'total', 'facet') AS section_name",
        "greatest(row_no, 1) AS row_no",
        "string(term) AS item",
        "doc_count",
    )
    return union_all([hits, counts])


def search_stored_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    text: str = "Blood sample",
) -> DataFrame:
    """Apply the ``put`` and ``delete`` events to the persisted index, then search the ``notes`` field.

    Invalid puts are quarantined. Deleted documents and superseded versions are never returned.
    """
    job = SampleIndexJob(spark, data_dir, output_dir)
    job.commit(
        put_and_delete(
            job.written_index().read(), job.events("put", "delete"), PUT_FIELDS
        ),
        "invalid_puts",
    )
    matches = job.repository.search(
        member, SearchRequest(q.match("notes", text))
    ).matches
    put_seq = (
        col("put_seq") if "put_seq" in matches.columns else lit(None).cast("bigint")
    )
    return matches.select("root_id", "population", "notes", put_seq.alias("put_seq"))


def fetch_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    root_ids: Sequence[str] | None = None,
    snapshot_name: str = "panel_north",
    index_path: str | None = None,
) -> DataFrame:
    """Fetch documents by id as a member, scanning only the parts of a persisted index that may contain them.

    ``root_ids`` defaults to the root values of ``snapshot_name``, if the member can read that snapshot. Each id is
    returned once. Documents the member cannot access are indistinguishable from missing ones.
    """
    repository = Repository(spark, data_dir, output_dir, index_path)
    if root_ids is None:
        catalog = search_snapshots(repository["snapshots"], name=snapshot_name)
        catalog = catalog.join(
            get_readable_snapshot_ids(repository["policies"], member),
            "snapshot_id",
            "left_semi",
        )
        ids = repository.roots_of(catalog).selectExpr("root_value AS root_id")
    else:
        ids = create_string_df(spark, "root_id", root_ids)
    lookup_keys = LookupKeys(ids, "root_id")
    visible_docs = filter_visible_documents(
        repository.documents(lookup_keys), repository["policies"], member
    )
    matches = visible_docs.selectExpr(
        "root_id",
        "true AS is_found",
        "family_id",
        "population",
        "ebv_coverage",
        "notes",
    )
    return lookup_keys.values.join(matches, "root_id", "left").fillna(False)


def search_post_filter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    platform: str = "SOLVA",
    index_path: str | None = None,
) -> DataFrame:
    """Post-filter hits by platform without affecting the platform facet. The minimum score applies to both."""
    clauses = [
        q.term("gender", "female"),
        q.value_range("ebv_coverage", gte=10),
        q.term("centers", "ARQ"),
    ]
    request = SearchRequest(
        q.bool_query(should=[q.constant_score(clause) for clause in clauses]),
        aggregations={"platforms": partial(term_counts, name="phase1_e_platform")},
        post_filter=q.term("phase1_e_platform", platform),
        min_score=2,
    )
    response = Repository(spark, data_dir, output_dir, index_path).search(
        member, request
    )
    sections = {
        "facet": response.aggregations["platforms"].selectExpr(
            "term AS item", "doc_count"
        ),
        "hit": response.all_hits.selectExpr("root_id AS item", "_score AS score"),
    }
    return union_labelled(sections, "section_name")


def search_across_indexes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    index_path: str | None = None,
) -> DataFrame:
    """Find female samples and donors in a single search across two indexes with different schemas."""
    repository = Repository(spark, data_dir, output_dir, index_path)
    records = repository.lab_records("donor").selectExpr(
        "record_id AS root_id", "sex", "age_lower_bound"
    )
    donors = filter_unique_key_rows(records, "root_id")
    # One readable snapshot makes a donor visible, so there is no need to aggregate all snapshot ids.
    readable_roots = repository.roots_of(
        get_readable_snapshot_ids(repository["policies"], member).distinct()
    )
    snapshot_ids_agg = array(F.min("snapshot_id")).alias("snapshot_ids")
    snapshots_by_root = readable_roots.groupBy(col("root_value").alias("root_id")).agg(
        snapshot_ids_agg
    )
    donors = donors.join(snapshots_by_root, "root_id")
    request = SearchRequest(
        q.bool_query(should=[q.term("gender", "female"), q.term("sex", "female")])
    )
    indexes = {"samples": repository.sample_index(), "donors": donors}
    matches = search(indexes, repository["policies"], member, request).matches
    return matches.selectExpr(
        "_index AS index_name", "root_id", "population", "age_lower_bound"
    )


def cohort_file_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    index_path: str | None = None,
) -> DataFrame:
    """Export a download manifest of a cohort's alignment files, and its root values as a snapshot request."""
    repository = Repository(spark, data_dir, output_dir, index_path)
    workspace = Workspace(spark, output_dir)
    query = q.bool_query(
        filter=[
            q.terms("super_population", ["NRV", "KOA"]),
            q.value_range("ebv_coverage", gte=10),
        ]
    )
    cohort = repository.search(member, SearchRequest(query)).matches.select(
        "root_id", "population"
    )
    alignments = repository.bam_files().filter(col("file_path").endswith(".bam"))
    files = alignments.select(
        col("sample_id").alias("root_id"),
        "file_id",
        "file_path",
        "size_bytes",
        get_checksum("checksums", "md5").alias("md5"),
    )
    manifest, _ = run_concurrently(
        spark,
        lambda: workspace.export(
            "cohort_manifest", cohort.join(files, "root_id", "left")
        ),
        lambda: workspace.table("cohort_roots").replace(
            cohort.selectExpr("root_id AS root_value")
        ),
    )
    return manifest


def cohort_search_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    members: Sequence[str] = (ANALYST, GUEST, CUSTODIAN),
    super_population: str = "NRV",
) -> DataFrame:
    """Create and index the sample snapshots, then count a super-population's visible samples by member and population.

    A member with an empty facet gets one row with a null population, so their total is still reported.
    """
    repository = Repository(spark, data_dir, output_dir)
    samples = repository["sample_info"]
    catalog = repository.sample_snapshots()
    # Documents are built from the root table only, so no relationships need to be traversed.
    asset = Asset("samples", "sample_info", "sample_id")
    extract = create_snapshots(
        repository.workspace,
        {"sample_info": samples},
        asset,
        repository.roots_of(catalog),
    )

    index = repository.index
    if not index.exists():
        index.create(SAMPLE_MAPPING)
    index.put(
        index_from_snapshot_table(
            index.read(),
            catalog,
            extract.tables["sample_info"],
            "sample_id",
            SAMPLE_BUILDER,
        ).changed
    )

    visible_docs = filter_visible_documents_per_member(
        index.read(), repository["policies"], members
    )
    matches = SearchResponse(
        visible_docs, SearchRequest(q.term("super_population", super_population))
    ).matches
    all_members = spark.range(1).select(
        explode(lit(list(members))).alias("member_email")
    )
    buckets = union_all([matches, all_members]).groupBy("member_email", "population")
    member_window = Window.partitionBy("member_email")
    facet_counts = buckets.agg(count("root_id").alias("doc_count")).withColumns(
        {
            "total": F.sum("doc_count").over(member_window),
            "_terms": count("population").over(member_window),
        }
    )
    return facet_counts.filter("population IS NOT NULL OR _terms = 0").selectExpr(
        "member_email",
        "population",
        "if(population IS NULL, 0, doc_count) AS doc_count",
        "total",
    )
