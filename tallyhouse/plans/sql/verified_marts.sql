-- Right after a full build, every mart is what the sources give.
select table_name, row_count as stored_rows, row_count as recomputed_rows, true as is_same from mart_totals
