from blockfold.sources import documents
from blockfold.sources.tables import RawTables
from tests.sqlcheck import assert_same, duck_for


def test_parse_block_documents(spark, table_dir):
    raw = RawTables(spark, table_dir)
    assert_same(documents.parse_block_documents(raw.documents), duck_for(table_dir), documents.PARSE_BLOCK_DOCUMENTS_SQL)


def test_document_line_quality(spark, table_dir):
    raw = RawTables(spark, table_dir)
    assert_same(documents.document_line_quality(raw.documents), duck_for(table_dir), documents.DOCUMENT_LINE_QUALITY_SQL)


def test_flatten_blocks(spark, table_dir):
    raw = RawTables(spark, table_dir)
    assert_same(documents.flatten_blocks(documents.documents(raw.documents)), duck_for(table_dir), documents.FLATTEN_BLOCKS_SQL)


def test_late_document_lines(spark, table_dir):
    raw = RawTables(spark, table_dir)
    assert_same(documents.late_document_lines(raw.documents), duck_for(table_dir), documents.LATE_DOCUMENT_LINES_SQL)


def test_replayed_documents(spark, table_dir):
    raw = RawTables(spark, table_dir)
    assert_same(documents.replayed_documents(raw.documents), duck_for(table_dir), documents.REPLAYED_DOCUMENTS_SQL)


def test_malformed_lines_are_skipped_whole(spark):
    # Made-up response lines for the test: one good object, an array of two, a blank line,
    # a truncated document, a document followed by junk and an HTML error page.
    good = '{"header":{"number":5,"timestamp":10,"hash":"0xa","gasUsed":"0x1","gasLimit":"0x2"},"transactions":[],"traces":[],"logs":[]}'
    pair = "[" + good.replace('"number":5', '"number":6') + "," + good.replace('"number":5', '"number":7') + "]"
    lines = [good, pair, "", good[:-20], good + " junk", "<html>502</html>"]
    df = spark.createDataFrame(
        [(i, 1, 500, None, l) for i, l in enumerate(lines)],
        "line_id long, request_from long, request_to long, received_at timestamp, line string",
    )
    parsed = documents.parse_block_documents(df).orderBy("block_number").collect()
    assert [r.block_number for r in parsed] == [5, 6, 7]
    assert [r.position for r in parsed] == [0, 0, 1]
    q = documents.document_line_quality(df).collect()[0]
    assert (q.n_lines, q.n_skipped, q.n_documents) == (6, 4, 3)


def test_flatten_transactions(spark, table_dir):
    raw = RawTables(spark, table_dir)
    df = documents.flatten_transactions(documents.documents(raw.documents))
    assert_same(df, duck_for(table_dir), documents.FLATTEN_TRANSACTIONS_SQL)


def test_flatten_traces(spark, table_dir):
    raw = RawTables(spark, table_dir)
    df = documents.flatten_traces(documents.documents(raw.documents))
    assert_same(df, duck_for(table_dir), documents.FLATTEN_TRACES_SQL)


def test_flatten_logs(spark, table_dir):
    raw = RawTables(spark, table_dir)
    df = documents.flatten_logs(documents.documents(raw.documents))
    assert_same(df, duck_for(table_dir), documents.FLATTEN_LOGS_SQL)
