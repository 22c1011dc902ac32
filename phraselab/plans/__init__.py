"""Jobs of (session, data folder) returning a DataFrame, with reference SQL beside them."""
