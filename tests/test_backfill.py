"""Loading archived export files into a stored raw table. All records are made up for the test."""

from __future__ import annotations

from dnsgrid.plans import exports
from dnsgrid.schemas import ODS_COLUMNS, ODS_SCHEMA
from dnsgrid.sinks.batch import write_partitioned
from dnsgrid.sources.tables import read_partitioned


def test_backfill_adds_only_lacking_records(spark, workdir):
    old = ("1.1.1.1", "a.com", "20260301000000", None, "0", "1", "ns", None, "9.9.9.9", "2026", "03", "01")
    raw, files = f"{workdir}/raw", f"{workdir}/files"
    write_partitioned(spark.createDataFrame([old, old], ODS_SCHEMA), raw)
    lines = ["client_ip,domain,time,target_ip,rcode,query_type,authority_record,add_msg,dns_ip",
             "1.1.1.1,a.com,20260301000000,,0,1,ns,,9.9.9.9", "", "1.1.1.1,A.com,20260301000000,,0,1,ns,,9.9.9.9\r",
             '2.2.2.2,b.com,20260302000000,3.3.3.3,0,1,ns,"x,y",9.9.9.9', '2.2.2.2,b.com,20260302000000,3.3.3.3,0,1,ns,"x,y",9.9.9.9,more',
             "2.2.2.2,b.com,2026030,,0,1,ns,,9.9.9.9", "4.4.4.4,c.com,20260302"]
    spark.createDataFrame([(line,) for line in lines], "line string").coalesce(1).write.text(files)
    added = exports.backfill_from_exports(spark, files, workdir, raw)
    assert added.columns == ODS_COLUMNS
    want = {("1.1.1.1", "A.com", "20260301000000", "", "0", "1", "ns", "", "9.9.9.9", "2026", "03", "01"),
            ("2.2.2.2", "b.com", "20260302000000", "3.3.3.3", "0", "1", "ns", "x,y", "9.9.9.9", "2026", "03", "02"),
            ("4.4.4.4", "c.com", "20260302", "", "", "", "", "", "", "2026", "03", "02")}
    assert sorted(map(tuple, added.collect())) == sorted(want)
    stored = [tuple(r) for r in read_partitioned(spark, raw, ODS_SCHEMA).collect()]
    assert len(stored) == 5 and stored.count(old) == 2 and want < set(stored)
    assert exports.backfill_from_exports(spark, files, workdir, raw).count() == 0
    assert read_partitioned(spark, raw, ODS_SCHEMA).count() == 5
