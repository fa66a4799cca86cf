"""Login event processing: archiving, exporting, windowed statistics, sessionization and sketches."""
