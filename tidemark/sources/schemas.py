"""Declared schemas of the replicated source tables and load-definition tables.

Reading with a declared schema skips footer inference over many files and makes
a missing or retyped column fail at read time instead of mid-load.
"""

from __future__ import annotations



CUSTTABLE_FEED = (
    "id string, recid bigint, isdelete tinyint, sinkcreatedon timestamp_ntz, "
    "sinkmodifiedon timestamp_ntz, recversion int, partition bigint, dataareaid string, "
    "accountnum string, name string, email string, custgroup string, "
    "creditlimit decimal(38,6), note string, landed_at timestamp_ntz")

VENDTRANS = (
    "recid bigint, voucher string, dataareaid string, accountnum string, invoice string, "
    "amountmst decimal(38,6), transdate timestamp_ntz, approveddate timestamp_ntz, "
    "duedate timestamp_ntz, lastsettledate timestamp_ntz, closed timestamp_ntz, "
    "accountingevent bigint, sinkmodifiedon timestamp_ntz")

VENDTABLE = (
    "recid bigint, accountnum string, dataareaid string, party bigint, "
    "sinkmodifiedon timestamp_ntz")

DIRPARTYTABLE = (
    "recid bigint, languageid string, name string, sinkmodifiedon timestamp_ntz")

GENERALJOURNALENTRY = (
    "recid bigint, subledgervoucher string, subledgervoucherdataareaid string, "
    "accountingdate timestamp_ntz, documentdate timestamp_ntz, sinkmodifiedon timestamp_ntz")

GENERALJOURNALACCOUNTENTRY = (
    "recid bigint, generaljournalentry bigint, transactioncurrencycode string, "
    "transactioncurrencyamount decimal(38,6), accountingcurrencyamount decimal(38,6), "
    "ledgeraccount string, sinkmodifiedon timestamp_ntz")

LEDGERJOURNALTABLE = (
    "recid bigint, journalnum string, dataareaid string, journaltype int, "
    "sinkmodifiedon timestamp_ntz")

LEDGERJOURNALTRANS = (
    "recid bigint, journalnum string, dataareaid string, voucher string, accounttype int, "
    "vendtransid bigint, ledgerdimensionname string, purchidrange string, "
    "sinkmodifiedon timestamp_ntz")

LOAD_TASKS = (
    "task_id int, job_id int, job_name string, job_isactive tinyint, sourceobjectid int, "
    "targetobjectid int, is_incremental tinyint, incremental_column string, "
    "incremental_column_dtype string, incremental_operator string, incremental_value string, "
    "is_merge tinyint, partition_orderby_column string, isactive tinyint")

COLUMN_MAPPINGS = (
    "mapping_id int, task_id int, source_column_name string, source_column_dtype string, "
    "target_column_name string, target_column_dtype string, is_primary tinyint, "
    "is_scd1 tinyint, is_scd2 tinyint, is_nullable tinyint, isactive tinyint")

DATA_OBJECTS = (
    "object_id int, connection_id int, connection_type string, host string, "
    "database_name string, schema_name string, object_name string, folder_path string, "
    "iscreated tinyint, isactive tinyint")

RUN_LOG = (
    "log_id bigint, task_id int, lineage_id string, processed_by string, "
    "starttime timestamp_ntz, endtime timestamp_ntz, status string, error_log string, "
    "dq_log string, source_record_count bigint, log_type int")

CONFIGURATION = (
    "config_id bigint, config_type string, config_name string, config_value string, "
    "isactive tinyint")

COMMIT_LOG = "commit_id bigint, table_path string, version bigint, content string"

# Source tables of the replicated ERP layer, by table name.
REPLICATED = {
    "custtable_feed": CUSTTABLE_FEED,
    "vendtrans": VENDTRANS,
    "generaljournalentry": GENERALJOURNALENTRY,
    "generaljournalaccountentry": GENERALJOURNALACCOUNTENTRY,
    "ledgerjournaltable": LEDGERJOURNALTABLE,
    "ledgerjournaltrans": LEDGERJOURNALTRANS,
    "vendtable": VENDTABLE,
    "dirpartytable": DIRPARTYTABLE,
}

CONTROL = {
    "load_tasks": LOAD_TASKS,
    "column_mappings": COLUMN_MAPPINGS,
    "data_objects": DATA_OBJECTS,
    "run_log": RUN_LOG,
    "configuration": CONFIGURATION,
    "commit_log": COMMIT_LOG,
}

ALL = {**REPLICATED, **CONTROL}
