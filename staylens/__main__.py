from staylens.plans.cli import run

if __name__ == "__main__":
    run()
