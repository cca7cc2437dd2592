"""DataFrame operators: keep-latest, upserts, diffs, paging and sampling, offset bookkeeping."""
