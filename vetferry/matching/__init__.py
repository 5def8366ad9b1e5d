"""Find a clinic's duplicate clients and invoices, within or across its source systems."""
