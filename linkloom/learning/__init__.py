"""Link graph models: topic classification, spam detection, link prediction, role clustering and page embeddings."""
