"""The incremental ingest: one pass per arrival, replays record nothing twice."""

from __future__ import annotations

from regionstats.plans import releases
from regionstats.session import new_store
from regionstats.sources.store import TableStore
from regionstats.sources.tables import read_table
from regionstats.streaming import ingest


def test_ingest_twice_on_one_checkpoint(spark, sf0001):
    store = TableStore(spark, new_store(spark, "ingest-test"))
    ledger = read_table(spark, sf0001, "processed_files")
    releases.seed_ledger(store, ledger)
    checkpoint = f"{store.root}/_checkpoint"
    first = ingest.ingest_new_releases(ingest.listing_stream(spark, f"{sf0001}/landed_files.parquet"), store, checkpoint)
    got = sorted((r.path, r.release_id) for r in first.collect())
    assert got and all(p.endswith(".ods") for p, _ in got)
    known = {r.filename for r in ledger.collect()}
    assert all(rid not in known for _, rid in got)
    ledger_versions = store.versions(releases.LEDGER)

    second = ingest.ingest_new_releases(ingest.listing_stream(spark, f"{sf0001}/landed_files.parquet"), store, checkpoint)
    assert sorted((r.path, r.release_id) for r in second.collect()) == got
    assert store.versions(releases.LEDGER) == ledger_versions

    handler = ingest.ReleaseIngest(store)
    replay = read_table(spark, sf0001, "landed_files")
    handler(replay, 0)
    assert store.versions(releases.LEDGER) == ledger_versions
    quarantined = spark.read.parquet(f"{store.root}/{ingest.QUARANTINE}").collect()
    assert all(not r.path.endswith(".txt") for r in quarantined)


def _landed(spark, folder, sf0001):
    """The two workbooks of one release, as the landed files hold them, under an all-digit release id made up for the test."""
    rows = read_table(spark, sf0001, "landed_files").where("path LIKE '%.ods'").orderBy("path").collect()
    kinds = {kind: next(r for r in rows if kind in r.path and len(bytes(r.content)) > 3000) for kind in ("evci9001_", "veh0142")}
    return [(f"{folder}/001437219842/{r.path.rsplit('/', 1)[-1]}", bytes(r.content)) for r in kinds.values()]


def test_release_split_over_batches_of_a_landing_folder(spark, sf0001, tmp_path):
    """One file per batch: the later batch completes the release instead of being skipped."""
    store = TableStore(spark, new_store(spark, "ingest-split"))
    landed = _landed(spark, tmp_path, sf0001)
    for path, content in landed:
        (tmp_path / "001437219842").mkdir(exist_ok=True)
        with open(path, "wb") as out:
            out.write(content)
    stream = ingest.landing_stream(spark, str(tmp_path), max_files_per_trigger=1)
    got = ingest.ingest_new_releases(stream, store, f"{store.root}/_checkpoint").collect()
    assert {r.release_id for r in got} == {"001437219842"} and len(got) == 2
    for table in ("chargers", "ev_registrations"):
        assert spark.read.parquet(f"{store.root}/published/{table}").count() > 0, table
    assert [r.filename for r in store.read(releases.LEDGER).collect()] == ["001437219842"]


def test_listing_stored_as_a_folder(spark, sf0001, tmp_path):
    files = read_table(spark, sf0001, "landed_files")
    files.repartition(3).write.parquet(str(tmp_path / "listing"))
    stream = ingest.listing_stream(spark, str(tmp_path / "listing"))
    store = TableStore(spark, new_store(spark, "ingest-folder"))
    assert ingest.ingest_new_releases(stream, store, f"{store.root}/_checkpoint").count() > 0
