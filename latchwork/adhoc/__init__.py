"""Ad hoc SQL over the streams and tables, run as batch or continuous queries."""
