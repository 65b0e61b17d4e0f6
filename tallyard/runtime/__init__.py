"""How jobs use the cluster: sessions, size checks, shared scratch space and concurrent actions."""
