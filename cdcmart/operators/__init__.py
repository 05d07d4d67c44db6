"""DataFrame -> DataFrame operators of the merge, the mart, audits and checks."""
