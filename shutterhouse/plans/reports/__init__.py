"""Reports on the warehouse, upload activity and library organisation."""
