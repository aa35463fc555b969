"""Statistical models for the catalogue: fitting, prediction, clustering and nearest neighbours."""
