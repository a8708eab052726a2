"""Writers: table lifecycle (create-if-absent, replace, append) and CSV export."""
